"""Source-versus-target reconciliation.

All reports here share one plan shape instead of one join per column:

1. tag each row with its side and union the two inputs;
2. aggregate by the comparison columns, counting ``m`` source rows and
   ``n`` target rows per group (map-side partial aggregation collapses
   repeated rows, so a hot key costs one partial row per task);
3. fold the groups into the five measures with one small global aggregate.

A group is *matchable* when none of its comparison columns is null, because
plain ``=`` never matches a null. Its contributions are:

========================  =====================================
Source, Target             ``m``, ``n``
Overlap                    ``m * n`` if matchable, else 0
Source extra               ``m`` unless matchable and ``n > 0``
Target extra               ``n`` unless matchable and ``m > 0``
========================  =====================================

The per-column reports first collapse equal rows, counting the copies on each
side, and store these rows once. A key with one such row per side gives all its
measures from that pair of rows. Only rows of other keys are grouped on
``keys + [c]`` for every compared column ``c``, with one grouping set each.
Values keep their types throughout, whatever the number of columns. Grouping is
by value, so NaN matches NaN and text compares exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tallyspark.functions.columns import all_not_null, col, fresh_name, literal_rows, quote
from tallyspark.session import stored

MEASURES = [
    "Source_Rec_Count",
    "Target_Rec_Count",
    "Overlap_Rec_Count",
    "Source_Extra_Rec_Count",
    "Target_Extra_Rec_Count",
]

# Fewest decimal places of a control total.
SUM_PLACES = 2

_NESTED = (T.ArrayType, T.StructType, T.MapType)

# Grouping sets carry a bit mask of the grouping columns; keep each batch
# of keys plus compared columns well inside it.
_MAX_GROUPING_COLUMNS = 60

# Decimal places that floating values are summed with.
_FLOAT_PLACES = 12

# Digits of the row counts that values are multiplied with.
_ROW_DIGITS = 18


class SchemaMismatchError(ValueError):
    """The two sides cannot be reconciled as described."""


# ---------------------------------------------------------------------------
# Schema checks
# ---------------------------------------------------------------------------


def schema_comparison(source: DataFrame, target: DataFrame) -> DataFrame:
    """Side-by-side listing of both schemas, one row per column position.

    Columns: position (1-based), source_column, source_type, target_column,
    target_type, same_name (exact, case counts) and same_type. A time without
    zone is a ``timestamp_ntz``, one with zone a ``timestamp``. The result
    has as many rows as the wider input has columns.
    """
    s_fields = source.schema.fields
    t_fields = target.schema.fields
    rows = []
    for pos in range(1, max(len(s_fields), len(t_fields)) + 1):
        sf = s_fields[pos - 1] if pos <= len(s_fields) else None
        tf = t_fields[pos - 1] if pos <= len(t_fields) else None
        s_name = sf.name if sf else None
        t_name = tf.name if tf else None
        s_type = sf.dataType.simpleString() if sf else None
        t_type = tf.dataType.simpleString() if tf else None
        rows.append(
            (
                pos,
                s_name,
                s_type,
                t_name,
                t_type,
                bool(sf and tf and s_name == t_name),
                bool(sf and tf and s_type == t_type),
            )
        )
    fields = [
        ("position", "int"),
        ("source_column", "string"),
        ("source_type", "string"),
        ("target_column", "string"),
        ("target_type", "string"),
        ("same_name", "boolean"),
        ("same_type", "boolean"),
    ]
    return literal_rows(source.sparkSession, rows, fields)


def require_same_columns(source: DataFrame, target: DataFrame, check_types: bool = False) -> None:
    """Raise :class:`SchemaMismatchError` unless names (and types) line up by position."""
    s_fields = source.schema.fields
    t_fields = target.schema.fields
    problems = []
    for pos in range(max(len(s_fields), len(t_fields))):
        sf = s_fields[pos] if pos < len(s_fields) else None
        tf = t_fields[pos] if pos < len(t_fields) else None
        if sf is None or tf is None or sf.name != tf.name:
            problems.append(
                f"position {pos + 1}: source {sf.name if sf else '<none>'!r}"
                f" vs target {tf.name if tf else '<none>'!r}"
            )
        elif check_types and sf.dataType != tf.dataType:
            problems.append(
                f"column {sf.name!r}: source {sf.dataType.simpleString()}"
                f" vs target {tf.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError("source and target differ: " + "; ".join(problems))


def _check_groupable(df: DataFrame, names: list[str]) -> None:
    bad = [f.name for f in df.schema.fields if f.name in names and isinstance(f.dataType, T.MapType)]
    if bad:
        raise SchemaMismatchError(f"map columns cannot be compared by value: {bad}")


def _aligned(source: DataFrame, target: DataFrame, names: list[str]) -> tuple[DataFrame, DataFrame]:
    """Select ``names`` from both sides, each pair in one common type.

    The common type is the one Spark's own union coercion picks; pairs that
    have none (for example a struct against a number) are compared as text. So
    is text against another type, because it may hold anything: text that is a
    value of the other type is written as that value is, and the rest stays.
    """
    s_casts, t_casts = [], []
    known = [(df, {f.name: f.dataType for f in df.schema.fields}) for df in (source, target)]
    for name in names:
        kinds = tuple(types[name] if name in types else df.select(col(name)).schema[0].dataType for df, types in known)
        common = kinds[0]
        if kinds[0] != kinds[1]:
            try:
                common = source.select(col(name)).limit(0).union(target.select(col(name)).limit(0)).schema[0].dataType
            except AnalysisException:
                common = T.StringType()
        for casts, kind, other in ((s_casts, kinds[0], kinds[1]), (t_casts, kinds[1], kinds[0])):
            value = col(name)
            if kinds[0] != kinds[1] and T.StringType() in kinds:
                as_other = value.try_cast(other) if kind == T.StringType() and not isinstance(other, _NESTED) else F.lit(None)
                value = F.coalesce(as_other.cast("string"), value.cast("string"))
            elif kind != common:
                value = value.cast(common)
            casts.append(value.alias(name))
    return source.select(*s_casts), target.select(*t_casts)


def _tagged_union(s: DataFrame, t: DataFrame, side: str) -> DataFrame:
    return s.withColumn(side, F.lit(True)).unionByName(t.withColumn(side, F.lit(False)))


def _side_counts(side: str, m: str, n: str) -> list[Column]:
    return [
        F.count_if(F.col(side)).alias(m),
        F.count_if(~F.col(side)).alias(n),
    ]


def _fold_measures(m: Column, n: Column, matchable: Column, weight: Column | None) -> list[Column]:
    """The five measures as aggregate expressions over (m, n) groups."""

    def w(x: Column) -> Column:
        return x if weight is None else x.cast(f"decimal({_ROW_DIGITS},0)") * weight

    return [
        F.sum(w(m)).alias(MEASURES[0]),
        F.sum(w(n)).alias(MEASURES[1]),
        F.sum(F.when(matchable, w(m * n))).alias(MEASURES[2]),
        F.sum(F.when(~matchable | (n == 0), w(m))).alias(MEASURES[3]),
        F.sum(F.when(~matchable | (m == 0), w(n))).alias(MEASURES[4]),
    ]


# ---------------------------------------------------------------------------
# Whole-row reports
# ---------------------------------------------------------------------------


def fill_numeric_nulls(df: DataFrame) -> DataFrame:
    """Replace null and NaN by 0 in numeric columns; other columns are kept."""
    return df.na.fill(0)


def record_summary(source: DataFrame, target: DataFrame) -> DataFrame:
    """One-row summary over whole rows.

    Numeric nulls and NaN are first replaced by 0 on both sides. A row
    counts as overlapping when it equals a row of the other side in every
    column; a remaining null (text, time) never matches. Repeated rows
    multiply: ``m`` and ``n`` copies add ``m * n`` to the overlap.
    Requires equal column names in equal order; types may differ.
    """
    require_same_columns(source, target)
    names = source.columns
    _check_groupable(source, names)
    s, t = _aligned(fill_numeric_nulls(source), fill_numeric_nulls(target), names)
    side = fresh_name(names, "side")
    m, n = fresh_name(names, "m"), fresh_name(names, "n")
    groups = _tagged_union(s, t, side).groupBy(*[col(c) for c in names]).agg(*_side_counts(side, m, n))
    folded = groups.agg(*_fold_measures(F.col(m), F.col(n), all_not_null(names), None))
    return folded.select(*[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in MEASURES])


def matching_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct whole rows present on both sides (nulls and NaN match themselves)."""
    require_same_columns(source, target)
    names = source.columns
    _check_groupable(source, names)
    s, t = _aligned(source, target, names)
    side = fresh_name(names, "side")
    m, n = fresh_name(names, "m"), fresh_name(names, "n")
    groups = _tagged_union(s, t, side).groupBy(*[col(c) for c in names]).agg(*_side_counts(side, m, n))
    return groups.where((F.col(m) > 0) & (F.col(n) > 0)).select(*[col(c) for c in names])


def unmatched_rows(source: DataFrame, target: DataFrame, side_column: str = "side") -> DataFrame:
    """Surplus whole rows of each side over the other, repeats kept.

    A row held ``m`` times in the source and ``n`` times in the target is
    returned ``max(m - n, 0)`` times tagged ``source`` and ``max(n - m, 0)``
    times tagged ``target`` (both directions of EXCEPT ALL in one pass).
    """
    from tallyspark.operators.relational import replicate_by_column

    require_same_columns(source, target)
    names = source.columns
    _check_groupable(source, names)
    s, t = _aligned(source, target, names)
    side = fresh_name(names, "side")
    m, n = fresh_name(names, "m"), fresh_name(names, "n")
    copies = fresh_name(names, "copies")
    groups = _tagged_union(s, t, side).groupBy(*[col(c) for c in names]).agg(*_side_counts(side, m, n))
    surplus = groups.where(F.col(m) != F.col(n)).select(
        *[col(c) for c in names],
        F.when(F.col(m) > F.col(n), F.lit("source")).otherwise(F.lit("target")).alias(side_column),
        F.abs(F.col(m) - F.col(n)).alias(copies),
    )
    return replicate_by_column(surplus, copies).drop(copies)


# ---------------------------------------------------------------------------
# Per-column reports
# ---------------------------------------------------------------------------


def _compared(source: DataFrame, keys: list[str], columns: list[str] | None) -> list[str]:
    missing = [k for k in keys if k not in source.columns]
    if missing:
        raise SchemaMismatchError(f"key columns missing from the source: {missing}")
    cols = [c for c in source.columns if c not in keys] if columns is None else list(columns)
    if not cols:
        raise SchemaMismatchError("no compared column besides the keys")
    return cols


class _Exact(NamedTuple):
    """How the values of a column are summed without losing a digit.

    As they are, or in two parts: the digits behind the point, and whole numbers.
    ``parts`` turns the SQL text of a value into that of its parts. Reports on wide
    tables have thousands of such terms, which Spark reads much faster as text.
    """

    places: int
    parts: Callable[[str], list[str]]


def _part_type(places: int) -> str:
    return f"decimal({min(places + 1, 38)},{places})"


def _split(value: str, places: int) -> list[str]:
    """The digits of a decimal behind the point and its whole number, both with its sign."""
    whole = f"cast(floor(abs({value})) AS decimal(38,0))"
    return [f"cast({value} % 1 AS {_part_type(places)})", f"CASE WHEN {value} < 0 THEN -{whole} ELSE {whole} END"]


def _split_float(value: str) -> list[str]:
    """As :func:`_split`. NaN and infinity, which have no decimal value, give null."""
    # From 2^53 on, a floating value has no decimal places.
    small = f"abs({value}) < {2**53}D"
    rest, whole = _split(f"cast({value} AS decimal(38,{_FLOAT_PLACES}))", _FLOAT_PLACES)
    large = f"WHEN abs({value}) < double('infinity') THEN cast({value} AS decimal(38,0))"
    return [f"CASE WHEN {small} THEN {rest} END", f"CASE WHEN {small} THEN {whole} {large} END"]


def _exact(data_type: T.DataType) -> _Exact:
    """How to sum a numeric type so that products with a number of rows stay exact."""
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return _Exact(_FLOAT_PLACES, _split_float)
    if not isinstance(data_type, T.DecimalType) or not data_type.scale:
        return _Exact(0, lambda value: [f"cast({value} AS decimal(38,0))"])
    if data_type.precision + _ROW_DIGITS >= 38:
        return _Exact(data_type.scale, lambda value: _split(value, data_type.scale))
    return _Exact(data_type.scale, lambda value: [value])


def _total(rest: str, whole: str, places: int, out: T.DecimalType) -> str:
    """The sum of both parts, rounded once to the places of ``out``; 0 if there is none."""
    rest, more = _split(f"coalesce({rest}, 0)", places)
    whole = f"(coalesce({whole}, 0) + {more})"
    # With one sign for both, rounding the rest rounds the sum.
    lent = f"CASE WHEN {whole} > 0 AND {rest} < 0 THEN 1 WHEN {whole} < 0 AND {rest} > 0 THEN -1 ELSE 0 END"
    return f"cast({whole} - {lent} AS decimal(37,{out.scale})) + cast({rest} + {lent} AS {_part_type(out.scale)})"


def _sum_type(df: DataFrame, columns: list[str]) -> T.DecimalType:
    """Type of the control totals: as many places as the summed decimals have, two at least."""
    scales = [f.dataType.scale for f in df.schema.fields if f.name in columns and isinstance(f.dataType, T.DecimalType)]
    return T.DecimalType(38, max([SUM_PLACES, *scales]))


def _column_report(
    source: DataFrame, target: DataFrame, keys: list[str], columns: list[str], weighted: bool, unique_keys: bool = False
) -> DataFrame:
    """Per-column measures; sums are exact and rounded once, at the end."""
    s, t = _aligned(source, target, keys + columns)
    sums = [_exact(s.schema[c].dataType) for c in columns] if weighted else None
    places = max(x.places for x in sums) if sums else 0
    stats = _column_stats(s, t, keys, columns, sums, places, unique_keys)
    out_type = _sum_type(s, columns) if weighted else T.LongType()
    measure = (lambda x: F.expr(_total(x, f"{x}_whole", places, out_type))) if weighted else F.col

    # Both sides hold one row per compared column: bounded by the schema,
    # not the data, so the measures are broadcast.
    names = literal_rows(source.sparkSession, list(enumerate(columns)), [("__idx", "int"), ("Column_Name", "string")])
    report = names.join(F.broadcast(stats), "__idx", "left")
    return report.orderBy("__idx").select("Column_Name", *[F.coalesce(measure(x), F.lit(0)).cast(out_type).alias(x) for x in MEASURES])


def _column_stats(
    s: DataFrame, t: DataFrame, keys: list[str], columns: list[str], sums: list[_Exact] | None, places: int, unique_keys: bool
) -> DataFrame:
    """The five measures by column number: of rows, or of values with ``places`` and parts in whole numbers beside them.

    With ``unique_keys`` nothing looks for repeated keys; one that turns up all
    the same is an error.
    """
    names = list(keys) + list(columns)
    side, row = fresh_name(names, "side"), fresh_name(names, "row")
    m, n = fresh_name(names, "m"), fresh_name(names, "n")
    s_row, t_row = fresh_name(names, "s_row"), fresh_name(names, "t_row")
    key_cols = [col(k) for k in keys]

    def payload(df: DataFrame) -> DataFrame:
        packed = F.struct(*[col(c).alias(f"c{i}") for i, c in enumerate(columns)])
        return df.select(*key_cols, packed.alias(row))

    tagged = _tagged_union(payload(s), payload(t), side)
    keys_ok = all_not_null(keys)
    if unique_keys:
        s_value, t_value = F.when(F.col(side), F.col(row)), F.when(~F.col(side), F.col(row))
        rows = [F.any_value(s_value, True).alias(s_row), F.any_value(t_value, True).alias(t_row)]
        per_key = tagged.where(keys_ok).groupBy(*key_cols).agg(*_side_counts(side, m, n), *rows)
        repeats = F.raise_error(F.lit(f"keys declared unique repeat: {', '.join(keys)}")).cast("boolean")
        once = F.when((F.col(m) <= 1) & (F.col(n) <= 1), F.lit(True)).otherwise(repeats)
        # Rows with a null key part match nothing, so they need no partner and no shuffle.
        alone = tagged.where(~keys_ok).select(*key_cols, s_value.alias(s_row), t_value.alias(t_row))
        pairs = per_key.where(once).select(*key_cols, s_row, t_row).unionByName(alone)
        return _pair_stats(pairs, keys_ok, len(columns), s_row, t_row, None, None, sums, places)

    # Equal rows collapse to one with its number of copies on each side.
    different = stored(tagged.groupBy(*key_cols, row).agg(*_side_counts(side, m, n)), "different-rows")
    in_s, in_t = F.col(m) > 0, F.col(n) > 0
    kinds = fresh_name(names, "kinds")
    per_key = different.groupBy(*key_cols).agg(
        F.sum(m).alias(m),
        F.sum(n).alias(n),
        F.greatest(F.count_if(in_s), F.count_if(in_t)).alias(kinds),
        F.any_value(F.when(in_s, F.col(row)), True).alias(s_row),
        F.any_value(F.when(in_t, F.col(row)), True).alias(t_row),
    )
    both = _pair_stats(per_key.where(F.col(kinds) == 1), keys_ok, len(columns), s_row, t_row, m, n, sums, places)

    # Keys with different rows on one side: compare them value by value.
    rk = {k: fresh_name(names, f"rk{i}") for i, k in enumerate(keys)}
    counts = different.groupBy(*key_cols).agg(F.greatest(F.count_if(in_s), F.count_if(in_t)).alias(kinds))
    repeated = counts.where(F.col(kinds) > 1).select(*[col(k).alias(rk[k]) for k in keys])
    cond = reduce(and_, [col(k).eqNullSafe(F.col(rk[k])) for k in keys])
    values = [F.col(row).getField(f"c{i}").alias(c) for i, c in enumerate(columns)]
    rest = different.join(repeated, cond, "left_semi").select(*key_cols, *values, m, n)
    batch = max(1, _MAX_GROUPING_COLUMNS - len(keys))
    for start in range(0, len(columns), batch):
        part = columns[start : start + batch]
        both = both.unionByName(_repeated_key_stats(rest, keys, part, start, m, n, sums and sums[start : start + batch], places))
    return both.groupBy("__idx").agg(*[F.sum(x).alias(x) for x in both.columns if x != "__idx"])


def _pair_stats(
    pairs: DataFrame, keys_ok: Column, n_columns: int, s_row: str, t_row: str, m: str | None, n: str | None, sums: list[_Exact] | None, places: int
) -> DataFrame:
    """The measures of keys with at most one row on each side, of which there are ``m`` and ``n`` copies (else one)."""
    copies = [(F.col(x) if x else F.lit(1)).alias(name) for x, name in ((m, "m"), (n, "n"))]
    pairs = pairs.select(keys_ok.alias("ok"), *copies, F.col(s_row).alias("s"), F.col(t_row).alias("t"))
    parts = [x.parts for x in sums] if sums else [lambda v: [f"CASE WHEN {v} IS NOT NULL THEN 1L END"]] * n_columns

    # The parts of each value and whether the pair is equal, worked out once for all measures.
    narrow, found, cells = [], [], []
    times = (lambda v, rows: f"{v} * cast({rows} AS decimal({_ROW_DIGITS},0))" if sums else f"{v} * {rows}") if m else lambda v, rows: v
    for i in range(n_columns):
        narrow.append(f"coalesce(ok AND s.c{i} = t.c{i}, false) AS e{i}")
        cell = [f"{i} AS __idx"]
        own = {x: parts[i](f"{x}.c{i}") for x in "st"}
        for k in range(len(own["s"])):
            s_part, t_part = f"s{i}_{k}", f"t{i}_{k}"
            narrow += [f"{own['s'][k]} AS {s_part}", f"{own['t'][k]} AS {t_part}"]
            found += [
                f"sum({times(s_part, 'm')}) AS r{i}_0_{k}",
                f"sum({times(t_part, 'n')}) AS r{i}_1_{k}",
                f"sum(CASE WHEN e{i} THEN {times(s_part, 'm * n')} END) AS r{i}_2_{k}",
                f"sum(CASE WHEN NOT e{i} THEN {times(s_part, 'm')} END) AS r{i}_3_{k}",
                f"sum(CASE WHEN NOT e{i} THEN {times(t_part, 'n')} END) AS r{i}_4_{k}",
            ]
        for j, name in enumerate(MEASURES):
            if not sums:
                cell.append(f"r{i}_{j}_0 AS {name}")
                continue
            whole = f"r{i}_{j}_1" if len(own["s"]) > 1 else "NULL"
            cell += [f"cast(r{i}_{j}_0 AS decimal(38,{places})) AS {name}", f"cast({whole} AS decimal(38,0)) AS {name}_whole"]
        cells.append(f"struct({', '.join(cell)})")
    found = pairs.selectExpr("m", "n", *narrow).agg(*map(F.expr, found))
    return found.selectExpr(f"inline(array({', '.join(cells)}))")


def _repeated_key_stats(
    rows: DataFrame, keys: list[str], columns: list[str], offset: int, m: str, n: str, sums: list[_Exact] | None, places: int
) -> DataFrame:
    """As :func:`_pair_stats`, for keys with several rows on a side: by groups of equal keys and value."""
    names = list(keys) + list(columns)
    gid = fresh_name([*names, m, n], "gid")
    sets = [[*[col(k) for k in keys], col(c)] for c in columns]
    groups = rows.groupingSets(sets, *[col(x) for x in names]).agg(F.grouping_id().alias(gid), F.sum(m).alias(m), F.sum(n).alias(n))

    # grouping_id() sets bit (width - 1 - i) when grouping column i is
    # left out of the set; the set for column j leaves out every other
    # compared column.
    width = len(names)
    all_compared = sum(1 << (width - 1 - (len(keys) + i)) for i in range(len(columns)))
    idx = F.lit(None).cast("int")
    present = F.lit(None).cast("boolean")
    value, whole = F.lit(None).cast(_part_type(places)), F.lit(None).cast("decimal(38,0)")
    for pos, c in enumerate(columns):
        hit = F.col(gid) == F.lit(all_compared & ~(1 << (width - 1 - (len(keys) + pos))))
        idx = F.when(hit, F.lit(offset + pos)).otherwise(idx)
        present = F.when(hit, col(c).isNotNull()).otherwise(present)
        if sums:
            # Whole numbers are kept apart throughout, so that one type holds the rest of every column.
            own, scale = sums[pos].parts(quote(c)), sums[pos].places
            rest, more = map(F.expr, own if len(own) > 1 else _split(own[0], scale))
            value, whole = F.when(hit, rest).otherwise(value), F.when(hit, more).otherwise(whole)

    per_group = groups.select(
        idx.alias("__idx"),
        present.alias("__present"),
        all_not_null(keys).alias("__keys_ok"),
        F.col(m).alias("__m"),
        F.col(n).alias("__n"),
        value.cast(_part_type(places)).alias("__value"),
        whole.alias("__whole"),
    ).where(F.col("__present"))
    folded = lambda weight: _fold_measures(F.col("__m"), F.col("__n"), F.col("__keys_ok"), weight)
    if not sums:
        return per_group.groupBy("__idx").agg(*folded(None))
    wholes = [x.alias(f"{name}_whole") for x, name in zip(folded(F.col("__whole")), MEASURES)]
    found = per_group.groupBy("__idx").agg(*folded(F.col("__value")), *wholes)
    return found.select("__idx", *[F.col(x).cast(k).alias(x) for x in found.columns[1:] for k in ["decimal(38,0)" if x.endswith("_whole") else f"decimal(38,{places})"]])


def column_counts(
    source: DataFrame,
    target: DataFrame,
    keys: list[str],
    columns: list[str] | None = None,
) -> DataFrame:
    """Per compared column: non-null counts on each side, in overlap and extra.

    For each compared column ``c`` (default: every non-key column in source
    order) rows are compared on ``keys + [c]``. Only rows with a non-null
    ``c`` count. Columns: Column_Name and the five ``*_Rec_Count`` measures
    (bigint), one row per compared column in order.
    """
    cols = _compared(source, keys, columns)
    _check_groupable(source, keys + cols)
    return _column_report(source, target, list(keys), cols, weighted=False)


def column_sums(
    source: DataFrame,
    target: DataFrame,
    keys: list[str],
    columns: list[str] | None = None,
    unique_keys: bool = False,
) -> DataFrame:
    """Per numeric compared column: control totals on each side, in overlap and extra.

    Same comparison as :func:`column_counts`, but each row adds its value of
    ``c`` instead of 1 (an overlapping pair adds the shared value once).
    Measures are exact sums with as many decimal places as the compared decimals
    have, two at least; an empty sum is 0; a floating NaN, which has no decimal
    value, adds nothing. Non-numeric compared columns are rejected.

    ``unique_keys`` declares that no key repeats within a side. The result is the
    same without a stored copy of the rows, and a key that repeats ends the job.
    """
    cols = _compared(source, keys, columns)
    bad = [
        f.name
        for f in source.schema.fields
        if f.name in cols and not isinstance(f.dataType, T.NumericType)
    ]
    bad += [
        f.name
        for f in target.schema.fields
        if f.name in cols and not isinstance(f.dataType, T.NumericType) and f.name not in bad
    ]
    if bad:
        raise SchemaMismatchError(f"control totals need numeric columns, got: {bad}")
    return _column_report(source, target, list(keys), cols, weighted=True, unique_keys=unique_keys)


# ---------------------------------------------------------------------------
# Keyed row comparison
# ---------------------------------------------------------------------------


def row_diff(
    source: DataFrame,
    target: DataFrame,
    keys: list[str],
    columns: list[str] | None = None,
    flag_column: str = "MATCHING",
    diff_column: str = "MissMatch_Column",
) -> DataFrame:
    """Each source row with a match flag and the names of differing columns.

    One row per pair of a source and a target row equal on ``keys`` (plain
    equality, so null keys never match), plus one row per source row with
    no partner; target-only rows do not appear. The flag is ``Y`` when a
    partner exists and every compared column is non-null on both sides and
    equal, else ``N``. The diff column lists, comma-separated in column
    order, the compared columns where both values are non-null and differ.
    Both sides must have the same column names, order and types.
    """
    require_same_columns(source, target, check_types=True)
    cols = _compared(source, keys, columns)
    taken = source.columns + [flag_column, diff_column]
    hit = fresh_name(taken, "partner")
    t_names = {c: fresh_name(taken + [hit], f"t{i}") for i, c in enumerate(keys + cols)}
    t = target.select(*[col(c).alias(t_names[c]) for c in keys + cols], F.lit(True).alias(hit))
    cond = None
    for k in keys:
        eq = col(k) == F.col(t_names[k])
        cond = eq if cond is None else cond & eq
    joined = source.join(t, cond, "left")

    both = {c: col(c).isNotNull() & F.col(t_names[c]).isNotNull() for c in cols}
    all_equal = F.col(hit).isNotNull()
    for c in cols:
        all_equal = all_equal & both[c] & (col(c) == F.col(t_names[c]))
    differing = [F.when(both[c] & (col(c) != F.col(t_names[c])), F.lit(c)) for c in cols]
    return joined.select(
        *[col(c) for c in source.columns],
        F.when(F.coalesce(all_equal, F.lit(False)), F.lit("Y")).otherwise(F.lit("N")).alias(flag_column),
        F.concat_ws(",", *differing).alias(diff_column),
    )


def repair_changes(source: DataFrame, target: DataFrame, key: str, change_column: str = "change") -> DataFrame:
    """The inserts, updates and deletes that make the target equal to the source.

    ``key`` is unique and never null on either side. Inserts and updates carry
    the source row; deletes carry the key and nulls. Rows whose columns all agree
    (null agrees with null, NaN with NaN) need no change and are left out. Both
    sides must have the same column names, order and types.
    """
    require_same_columns(source, target, check_types=True)
    _check_groupable(source, source.columns)
    s = source.select(col(key).alias("s_key"), F.struct(*[col(c) for c in source.columns]).alias("s_row"))
    t = target.select(col(key).alias("t_key"), F.struct(*[col(c) for c in source.columns]).alias("t_row"))
    change = (
        F.when(F.col("t_key").isNull(), F.lit("insert"))
        .when(F.col("s_key").isNull(), F.lit("delete"))
        .when(~F.col("s_row").eqNullSafe(F.col("t_row")), F.lit("update"))
    )
    both = s.join(t, F.col("s_key") == F.col("t_key"), "full").withColumn("change", change).where("change IS NOT NULL")
    row = F.col("s_row")
    return both.select(
        F.col("change").alias(change_column),
        *[F.coalesce("s_key", "t_key").alias(c) if c == key else row.getField(c).alias(c) for c in source.columns],
    )


# ---------------------------------------------------------------------------
# Profiles that explain the reports
# ---------------------------------------------------------------------------


def key_profile(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Per side: rows, distinct keys, keys held more than once, rows with a null key part.

    Repeated keys are why overlaps multiply (``m × n``) and null key parts
    why rows never match; this profile shows both before the reports are read.
    """
    missing = [k for k in keys if k not in source.columns or k not in target.columns]
    if missing:
        raise SchemaMismatchError(f"key columns missing: {missing}")
    side = fresh_name(keys, "side")
    s, t = _aligned(source, target, keys)
    tagged = s.withColumn(side, F.lit("source")).unionByName(t.withColumn(side, F.lit("target")))
    per_key = tagged.groupBy(side, *[col(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("__rows"), all_not_null(keys).alias("__complete")
    )
    # Both sides appear even when one of them is empty.
    sides = literal_rows(source.sparkSession, [("source",), ("target",)], [(side, "string")])
    profile = per_key.groupBy(side).agg(
        F.sum("__rows").alias("rows"),
        F.count_if(F.col("__complete")).alias("distinct_keys"),
        F.count_if(F.col("__complete") & (F.col("__rows") > 1)).alias("repeated_keys"),
        F.sum(F.when(~F.col("__complete"), F.col("__rows"))).alias("null_key_rows"),
    )
    out = sides.join(F.broadcast(profile), side, "left").orderBy(side)
    return out.select(
        F.col(side).alias("side"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "distinct_keys", "repeated_keys", "null_key_rows")],
    )


def mismatch_by_column(source: DataFrame, target: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """Per compared column, the pairs of rows equal on ``keys`` whose non-null values differ.

    One row per compared column in order (0 when it never differs), so the
    columns that drift most stand out. For each key and column the pairs are
    counted from the numbers of equal values, not made.
    """
    cols = _compared(source, keys, columns)
    counts = column_counts(source, target, keys, cols).withColumnRenamed("Overlap_Rec_Count", "equal_pairs")
    s, t = (df.select(*[col(c) for c in keys + cols]) for df in _aligned(source, target, keys + cols))
    held = [F.count(col(c)).alias(f"__h{i}") for i, c in enumerate(cols)]
    side = [df.where(all_not_null(keys)).groupBy(*[col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(*held) for df in (s, t)]
    both = side[0].alias("s").join(side[1].alias("t"), [f"__k{i}" for i in range(len(keys))])
    pairs = [F.sum(F.col(f"s.__h{i}") * F.col(f"t.__h{i}")) for i in range(len(cols))]
    cells = F.array(*[F.struct(F.lit(c).alias("name"), p.alias("pairs")) for c, p in zip(cols, pairs)])
    met = both.agg(cells.alias("cells")).select(F.inline("cells"))
    order = literal_rows(source.sparkSession, list(enumerate(cols)), [("__idx", "int"), ("Column_Name", "string")])
    named = order.join(F.broadcast(met), F.col("Column_Name") == F.col("name")).select("__idx", F.col("name"), "pairs")
    report = named.join(F.broadcast(counts), F.col("name") == F.col("Column_Name"))
    differing = (F.coalesce("pairs", F.lit(0)) - F.col("equal_pairs")).cast("bigint")
    return report.orderBy("__idx").select("Column_Name", differing.alias("differing_pairs"))
