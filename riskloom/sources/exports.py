"""File exports for external consumers. Each returns the records read back from the written files.

Files are placed at the top level of the export directory so any reader can find them. A rerun moves
the previous export's files to the ``_exports`` archive and leaves all other files untouched.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.functions.expressions import add_columns
from riskloom.functions.numeric import nan_to_null
from riskloom.operators.alerts import ALERT_COLUMNS
from riskloom.operators.scores import with_rounded_scores
from riskloom.sources.folders import Commit, get_read_schema
from riskloom.storage import HadoopPath

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_JSON_OPTIONS = {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false", "lineSep": "\n"}

# CSV files with quoted line breaks are not splittable on read, so cap the records per file.
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write CSV files with headers. Nulls, NaNs and empty strings are written as empty fields."""
    null_templates = {"string": "nullif(`{}`, '')", "double": nan_to_null("`{}`")}
    null_exprs = {
        name: null_templates[dtype].format(name)
        for name, dtype in df.dtypes
        if dtype in null_templates
    }
    return _export(add_columns(df, null_exprs), folder, "csv", _CSV_OPTIONS)


def export_scores(scores: DataFrame, folder: str) -> DataFrame:
    """Write records as JSON Lines, with scores rounded to four decimal places."""
    return _export(with_rounded_scores(scores), folder, "json", _JSON_OPTIONS)


def export_alerts(alerts: DataFrame, folder: str) -> DataFrame:
    """Write the eight alert fields as JSON Lines, with the score rounded to four decimal places."""
    return export_scores(alerts.select(*ALERT_COLUMNS), folder)


def _export(
    df: DataFrame, folder: str, file_format: str, options: Mapping[str, str]
) -> DataFrame:
    spark = df.sparkSession
    archive_dir = f"{folder}/_exports"
    last_commit = Commit.last(spark, archive_dir)
    write_name = last_commit.new_name()
    df.write.save(f"{archive_dir}/{write_name}", file_format, **options)
    staged_paths = HadoopPath(spark, f"{archive_dir}/{write_name}/part-*").matches()
    files = [path.rpartition("/")[2] for path in staged_paths]

    # Archive, commit, then publish, so the next run can find any files an interrupted run exposed.
    for file in last_commit.notes.get("files", ()):
        if (published_path := HadoopPath(spark, f"{folder}/{file}")).exists():
            published_path.move_to(f"{archive_dir}/{last_commit.writes[0]}/{file}")
    last_commit.follow(spark, archive_dir, writes=[write_name], notes={"files": files})
    for file in files:
        HadoopPath(spark, f"{archive_dir}/{write_name}/{file}").move_to(
            f"{folder}/{file}"
        )
    paths = [f"{folder}/{file}" for file in files]
    return spark.read.load(paths, file_format, get_read_schema(df), **options)
