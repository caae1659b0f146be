"""Writers: tab-separated text, headed delimited text, quoted CSV, pipe text, Avro,
hash shards and range buckets.  Every writer takes a ``mode``: ``"overwrite"`` replaces the
target folder only, ``"errorifexists"`` refuses to touch an existing one."""

from tallyframe.sinks.writers import (
    AVRO_FORMAT,
    avro_schema,
    read_avro,
    read_tab_text,
    sort_by_avro_schema,
    tab_lines,
    write_avro,
    write_bucketed_tab_text,
    write_headed_tsv,
    write_pipe_text,
    write_quoted_csv,
    write_sharded_tab_text,
    write_tab_text,
)

__all__ = [
    "AVRO_FORMAT", "avro_schema", "read_avro", "read_tab_text", "sort_by_avro_schema", "tab_lines",
    "write_avro", "write_bucketed_tab_text", "write_headed_tsv", "write_pipe_text", "write_quoted_csv",
    "write_sharded_tab_text", "write_tab_text",
]
