"""Reader for raw reading CSV files whose rows have too few or too many fields.

The last field of every line is the source file name; earlier fields fill the
fourteen reading fields by position.  The file is scanned with an over-wide
all-text schema, so short rows read as trailing NULLs and long rows keep their
extra fields; the source is then the last non-empty field and its slot is cleared.
Of a line with more fields than the schema, the source is taken from the raw text.

Quoted line breaks make each file one task, so files should stay below a gigabyte or so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.sources.tables import RAW_READING_FIELDS

MAX_FIELDS = 64
#: The last non-empty field of a raw line, quoted or not.
LAST_FIELD = r'("(?:[^"]|"")*"|[^",\s][^",]*)[\s,]*$'


def read_ragged_csv(spark: SparkSession, path: str, max_fields: int = MAX_FIELDS) -> DataFrame:
    """Headered CSV of raw readings to the fifteen text fields, one row per
    non-empty data line.  Quoted fields may span lines."""
    schema = T.StructType([T.StructField(f"_f{i}", T.StringType()) for i in range(max_fields)] + [T.StructField("_raw", T.StringType())])
    d = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
         .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_raw").option("encoding", "UTF-8").csv(path))
    fields = [F.col(f"_f{i}") for i in range(max_fields)]
    last = F.greatest(*[F.when(c.isNotNull() & (c != ""), F.lit(i)) for i, c in enumerate(fields)])
    arr = F.array(*fields)
    # Lines of another width than the schema's come with their raw text. Commas may be quoted,
    # so this picks some shorter lines too; their last field is the same either way.
    long = F.coalesce(F.length("_raw") - F.length(F.replace("_raw", F.lit(","))) >= max_fields, F.lit(False))
    quoted = F.regexp_extract("_raw", LAST_FIELD, 1)
    raw_last = F.when(quoted.startswith('"'), F.replace(F.expr("substring(_q, 2, length(_q) - 2)"), F.lit('""'), F.lit('"'))).otherwise(F.col("_q"))
    named = RAW_READING_FIELDS[:-1]
    out = (d.withColumn("_q", F.when(long, quoted)).select(last.alias("_last"), arr.alias("_a"), F.when(F.col("_q").isNotNull(), raw_last).alias("_source"))
           .filter(F.col("_last").isNotNull()))
    return out.select(*[F.when(F.lit(i) < F.col("_last"), F.col("_a")[i]).alias(n) for i, n in enumerate(named)],
                      F.coalesce("_source", F.element_at("_a", F.col("_last") + 1)).alias("source"))
