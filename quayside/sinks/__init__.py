"""Writers: staged Parquet tables, hourly exports, replay-safe appends."""
