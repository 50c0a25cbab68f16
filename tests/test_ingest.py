"""The stored session table from parquet and from CSV exports."""

from pyspark.sql import functions as F
from visitflow.sources.exports import EXPORT_COLUMNS, read_csv_export


def as_csv(rows, columns):
    def field(value):
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'
    return "\n".join([",".join(columns), *(",".join(field(r.get(c, "more")) for c in columns) for r in rows)]) + "\n"


def test_one_csv_file_is_read_by_many_tasks(spark, tmp_path):
    # made up: line breaks, quotes and commas at changing places, so that blocks start anywhere in a value
    rows = [{"session_id": str(i), "visit_id": i, "hits": 'a,"\n' * (i % 7) + "x" * (i % 40) + "\r\n\n" * (i % 3),
             "channel_grouping": None if i % 2 else "", "device": '"' * (i % 5)} for i in range(3000)]
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n")):
        columns = ["session_id", "visit_id", "hits", "channel_grouping", "device"] + [
            c for c in EXPORT_COLUMNS if c not in rows[0]]
        lines = [as_csv([dict.fromkeys(columns) | r], columns).split("\n", 1)[1][:-1] for r in rows]
        (tmp_path / name).write_bytes(end.join([",".join(columns), *lines, ""]).encode())
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        try:
            spark.conf.set("spark.sql.files.maxPartitionBytes", "20011")
            got = read_csv_export(spark, str(tmp_path / name)).select(*rows[0], F.spark_partition_id().alias("task")).collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert len({r.task for r in got}) > 5
        assert sorted((tuple(r)[:-1] for r in got), key=lambda r: r[1]) == [tuple(r.values()) for r in rows]
