"""Writers: CSV folders, text lines and rewritten table layouts."""
