"""The crash tables: declared schemas, readers and cleaning.

A crash is ``crash_id``; a unit (vehicle, pedestrian, cyclist) is
``(crash_id, unit_nbr)``; a person is ``(crash_id, unit_nbr, prsn_nbr)``.
No key is unique in any table, and exports repeat rows, so every analysis
starts from the *clean* table: rows equal in every column (NULL equal to
NULL) count once, and rows differing in any column -- even one no analysis
names -- both stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared column types of the export tables, in file order.
SCHEMAS: dict[str, T.StructType] = {
    "persons": _schema(
        ("crash_id", _L), ("unit_nbr", _I), ("prsn_nbr", _I),
        ("prsn_type_id", _S), ("prsn_occpnt_pos_id", _S),
        ("prsn_injry_sev_id", _S), ("prsn_age", _I),
        ("prsn_ethnicity_id", _S), ("prsn_gndr_id", _S),
        ("prsn_alc_rslt_id", _S), ("prsn_death_ts", _TS),
        ("drvr_lic_type_id", _S), ("drvr_lic_state_id", _S), ("drvr_zip", _S)),
    "units": _schema(
        ("crash_id", _L), ("unit_nbr", _I), ("unit_desc_id", _S),
        ("veh_lic_state_id", _S), ("vin", _S), ("veh_mod_year", _I),
        ("veh_color_id", _S), ("veh_make_id", _S), ("veh_mod_id", _S),
        ("veh_body_styl_id", _S), ("fin_resp_type_id", _S),
        ("veh_dmag_scl_1_id", _S), ("veh_dmag_scl_2_id", _S),
        ("contrib_factr_1_id", _S), ("crash_ts", _TS)),
    "charges": _schema(
        ("crash_id", _L), ("unit_nbr", _I), ("prsn_nbr", _I),
        ("charge", _S), ("citation_nbr", _S)),
    "endorsements": _schema(
        ("crash_id", _L), ("unit_nbr", _I), ("drvr_lic_endors_id", _S)),
    "restrictions": _schema(
        ("crash_id", _L), ("unit_nbr", _I), ("drvr_lic_restric_id", _S)),
    "damages": _schema(("crash_id", _L), ("damaged_property", _S)),
    "receipts": _schema(("crash_id", _L), ("unit_nbr", _I), ("received_ts", _TS)),
}

# The tables of a crash export.  Receipts are kept beside it: when the record of a
# unit was received.
TABLES = tuple(t for t in SCHEMAS if t != "receipts")

# Columns an analysis relies on; a table missing one of them is rejected at
# load time.  Other columns are optional and kept when present.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "persons": ("crash_id", "unit_nbr", "prsn_nbr", "prsn_injry_sev_id",
                "prsn_gndr_id", "prsn_ethnicity_id", "drvr_lic_state_id",
                "drvr_zip"),
    "units": ("crash_id", "unit_nbr", "veh_body_styl_id", "veh_make_id",
              "veh_color_id", "veh_dmag_scl_1_id", "veh_dmag_scl_2_id",
              "fin_resp_type_id"),
    "charges": ("crash_id", "unit_nbr", "charge"),
    "endorsements": ("crash_id", "unit_nbr", "drvr_lic_endors_id"),
    "restrictions": ("crash_id", "unit_nbr"),
    "damages": ("crash_id", "damaged_property"),
    "receipts": ("crash_id", "received_ts"),
}

UNIT_KEY = ("crash_id", "unit_nbr")
PERSON_KEY = ("crash_id", "unit_nbr", "prsn_nbr")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in an export folder (one Parquet per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one export table as it is delivered, repeats included.

    Known columns get their declared types.  Columns beyond those are kept, since
    rows that differ only there are different rows.  A table without a column
    that the analyses rely on is an error.
    """
    path = table_path(data_dir, name)
    found = spark.read.parquet(path)
    missing = [c for c in REQUIRED_COLUMNS[name] if c not in found.columns]
    if missing:
        raise ValueError(f"table {name!r} lacks required columns {missing}")
    declared = {f.name: f for f in SCHEMAS[name].fields}
    schema = T.StructType([declared.get(f.name, f) for f in found.schema.fields])
    if [f.dataType for f in schema.fields] == [f.dataType for f in found.schema.fields]:
        return found
    return spark.read.schema(schema).parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path, in any store that Spark reads, is a folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def clean(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column (NULL equal to NULL).

    A map-side partial deduplication runs before the one shuffle on the
    whole row, so a group of copies -- even one row repeated across a large
    share of the export -- crosses the shuffle at most once per map task and
    never piles up in one reduce task.  Hashing the whole row spreads the
    distinct rows evenly even when one crash holds a large share of them.
    When the partial hash table outgrows memory, Spark finishes that task's
    partial pass by sorting and spilling, so mostly distinct input costs
    some map-side work but no failure.  Filters applied on top are pushed
    below the deduplication to the scan by the optimizer.
    """
    return df.distinct()


def load_clean(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and clean one table."""
    return clean(read_table(spark, data_dir, name))


def load_all_clean(spark: SparkSession, data_dir: str,
                   names: tuple[str, ...] = TABLES) -> dict[str, DataFrame]:
    """Clean versions of several tables, keyed by name."""
    return {n: load_clean(spark, data_dir, n) for n in names}
