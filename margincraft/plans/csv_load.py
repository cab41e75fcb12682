"""Loading staging from CSV extracts, with the usual texts for missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margincraft.operators import staging
from margincraft.operators.quality import source_file_status
from margincraft.sources import storage
from margincraft.sources.csv import SourceLoadError, read_csv_text, typed_with_problems
from margincraft.sources.specs import SOURCES

# Fields that hold exactly one of these texts are missing, in text columns too.
MISSING_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN",
    "None", "n/a", "nan", "null",
)
REPORT = "source string, rows_read long, missing_values long, rows_staged long, rows_dropped long"


def load_csv_extracts_to(spark: SparkSession, csv_dir: str, target: str) -> DataFrame:
    """Load the CSV folders ``csv_dir/<table>`` into new staging tables under ``target``.

    Nothing is read unless all five extracts exist and hold data, and nothing becomes current when a
    value does not fit its declared type.  Returns one row per source with the rows read, missing fields,
    rows staged and rows dropped; it is also written, as table ``load_report`` beside the staging tables.
    """
    paths = {name: f"{csv_dir}/{spec.table}" for name, spec in SOURCES.items()}
    absent = [path for path in paths.values() if source_file_status(spark, path)]
    if absent:
        raise SourceLoadError(f"missing or empty extracts: {', '.join(absent)}")
    folder = f"{target}/{storage.new_snapshot_name()}"
    report = []
    for name, path in paths.items():
        spec = SOURCES[name]
        text = read_csv_text(spark, path)
        unknown = [c for c in spec.columns if c not in text.columns]
        if unknown:
            raise SourceLoadError(f"extract {path} lacks columns {unknown}")
        text = text.select(*[F.when(~F.col(c).isin(*MISSING_MARKERS), F.col(c)).alias(c) for c in spec.columns])
        typed, problems = typed_with_problems(text, name)
        missing = sum((F.col(c).isNull().cast("long") for c in spec.columns), F.lit(0))
        counts = text.agg(F.count(F.lit(1)), F.coalesce(F.sum(missing), F.lit(0))).first()
        unfit = {c: n for c, n in problems.first().asDict().items() if n}
        if unfit:
            raise SourceLoadError(f"extract {path} has values that do not fit their types: {unfit}")
        staged = f"{folder}/stg_{name}"
        staging.stage_source(typed.where(F.col(spec.key).isNotNull()), name).write.parquet(staged)
        kept = spark.read.parquet(staged).count()
        report.append((name, counts[0], counts[1], kept, counts[0] - kept))
    result = spark.createDataFrame(report, REPORT)
    result.coalesce(1).write.parquet(f"{folder}/load_report")
    storage.commit(spark, folder)
    return result
