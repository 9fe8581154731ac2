"""The Gold star schema: five dimensions and five facts built from Silver.

Dimensions hold the distinct non-NULL members of one Silver column, numbered
1..n in code-point order (:func:`~amrlake.operators.keys.dense_keys`). Facts are
the Silver rows inside the reporting window, with names swapped for keys. A
row without a matching member keeps a NULL key, except in the resistance fact,
which requires an antibiotic.

Keys depend on the sorted member list, so a new member renumbers those after
it: dimensions and facts are always rebuilt together.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake.operators.keys import Dimension, dense_keys
from amrlake.operators.lookup import lookup_key
from amrlake.plans.silver import SilverTables
from amrlake.sources.storage import new_run_root, overwrite_table

# Default reporting window, both ends included.
WINDOW_START = 2019
WINDOW_END = 2023

DIMENSIONS = ("dim_year", "dim_geography", "dim_infection", "dim_pathogen", "dim_antibiotic")
FACTS = (
    "fact_country_coverage",
    "fact_global_pathogen",
    "fact_global_amr",
    "fact_system_capacity",
    "fact_current_indicators",
)


def in_window(df: DataFrame, start: int, end: int) -> DataFrame:
    """Rows whose year lies in [start, end]; a NULL year is outside."""
    return df.where(F.col("year").between(start, end))


def year_range(spark: SparkSession, start: int, end: int) -> DataFrame:
    """One row per year from start to end inclusive."""
    return spark.range(start, end + 1).select(F.col("id").cast("int").alias("year"))


class Star:
    """Dimensions and facts over a set of Silver tables, built on first use."""

    def __init__(
        self,
        silver: SilverTables,
        start: int = WINDOW_START,
        end: int = WINDOW_END,
        silver_is_computed: bool = True,
    ):
        self.silver = SilverTables(**dict(silver.items()))
        self.start = start
        self.end = end
        self.spark = silver.coverage_maps.sparkSession
        self.silver_is_computed = silver_is_computed

    @classmethod
    def from_landing(cls, spark: SparkSession, source_dir: str, start: int = WINDOW_START, end: int = WINDOW_END) -> "Star":
        return cls(SilverTables.from_landing(spark, source_dir), start, end)

    # Dimensions -----------------------------------------------------------

    @cached_property
    def dim_year(self) -> DataFrame:
        return year_range(self.spark, self.start, self.end)

    # Silver table, column and key of each dimension.
    DIMENSION_SOURCES = {
        "geography": ("coverage_maps", "country", "geography_id"),
        "infection": ("coverage_maps", "specimen", "infection_id"),
        "pathogen": ("pathogen_antibiotic_coverage", "pathogen", "pathogen_id"),
        "antibiotic": ("pathogen_antibiotic_coverage", "antibiotic", "antibiotic_id"),
    }

    def _members(self, attribute: str, rows: DataFrame | None = None) -> Dimension:
        """Build a dimension from its Silver table, or from ``rows`` that hold all of its names."""
        source, column, key = self.DIMENSION_SOURCES[attribute]
        names = (getattr(self.silver, source) if rows is None else rows).select(column)
        return dense_keys(names.where(F.col(column) != "") if attribute == "antibiotic" else names, column, key)

    def _unbuilt(self, source: str, attributes: list[str]) -> list[str]:
        """Those of the dimensions that come from ``source`` and do not exist yet."""
        return [a for a in attributes if a not in self.__dict__ and self.DIMENSION_SOURCES[a][0] == source]

    @cached_property
    def geography(self) -> Dimension:
        return self._members("geography")

    @cached_property
    def infection(self) -> Dimension:
        return self._members("infection")

    @cached_property
    def pathogen(self) -> Dimension:
        return self._members("pathogen")

    @cached_property
    def antibiotic(self) -> Dimension:
        return self._members("antibiotic")

    def dimension(self, key: str) -> Dimension:
        """The dimension that a key column points to."""
        return next(getattr(self, name) for name, (_, _, k) in self.DIMENSION_SOURCES.items() if k == key)

    @property
    def dim_geography(self) -> DataFrame:
        return self.geography.df

    @property
    def dim_infection(self) -> DataFrame:
        return self.infection.df

    @property
    def dim_pathogen(self) -> DataFrame:
        return self.pathogen.df

    @property
    def dim_antibiotic(self) -> DataFrame:
        return self.antibiotic.df

    # Facts ----------------------------------------------------------------

    def windowed(self, df: DataFrame) -> DataFrame:
        return in_window(df, self.start, self.end)

    # Dimensions of each fact.
    FACT_DIMENSIONS = {
        "fact_country_coverage": ("geography", "infection"),
        "fact_global_pathogen": ("infection", "pathogen"),
        "fact_global_amr": ("infection", "pathogen", "antibiotic"),
    }
    FACT_SOURCES = {
        "fact_country_coverage": "coverage_maps",
        "fact_global_pathogen": "pathogen_infection_coverage",
        "fact_global_amr": "pathogen_antibiotic_coverage",
    }

    def _belongs(self, name: str, antibiotic: str = "antibiotic") -> Column:
        """Whether a Silver row is a row of the fact; the resistance fact requires an antibiotic."""
        inside = F.col("year").between(self.start, self.end)
        return inside & (F.col(antibiotic) != "") if name == "fact_global_amr" else inside

    def fact(self, name: str, keys: tuple[str, ...] | None = None) -> DataFrame:
        """Rows of a keyed fact with only the requested key columns looked up.

        If a dimension comes from the fact's own Silver table and is not built yet, the
        columns that both need are written once, and the landed lines are parsed once.
        """
        source = self.FACT_SOURCES[name]
        rows = getattr(self.silver, source)
        names = {a: self.DIMENSION_SOURCES[a][1] for a in self.FACT_DIMENSIONS[name]}
        wanted = [a for a in names if keys is None or self.DIMENSION_SOURCES[a][2] in keys]
        unbuilt = self._unbuilt(source, wanted)
        if unbuilt and self.silver_is_computed:
            used = {*names.values(), *TABLE_COLUMNS[name]}
            rows = _written(self.spark, rows.select(*[c for c in rows.columns if c in used]), source)
        for attribute in unbuilt:
            self.__dict__[attribute] = self._members(attribute, rows)
        rows = rows.where(self._belongs(name))
        for attribute in wanted:
            rows = lookup_key(rows, getattr(self, attribute), names[attribute])
        return rows.select(*[c for c in TABLE_COLUMNS[name] if c in rows.columns])

    def aggregate(self, name: str, keys: list[str], *measures: Column) -> DataFrame:
        """Aggregate a keyed fact by key columns and ``year``; keys are looked up for the result only.

        Rows are grouped by member names, which stand in the key columns meanwhile, so
        ``measures`` can count distinct keys. A dimension that comes from the same Silver
        table is built from the grouped rows, so that table is read once. Names without a
        member come back with a NULL key, one row a name.
        """
        source = self.FACT_SOURCES[name]
        sources = {self.DIMENSION_SOURCES[a][2]: a for a in self.FACT_DIMENSIONS[name]}
        rows = getattr(self.silver, source).withColumnsRenamed(
            {self.DIMENSION_SOURCES[a][1]: key for key, a in sources.items()}
        )
        belongs = self._belongs(name, "antibiotic_id")
        wanted = {key: sources[key] for key in keys if key in sources}
        unbuilt = self._unbuilt(source, list(wanted.values()))
        if unbuilt:
            # Names that occur only outside the fact are members too.
            marked = rows.groupBy(*keys, F.coalesce(belongs, F.lit(False)).alias("_belongs")).agg(*measures)
            marked = _written(self.spark, marked, f"{name}_by_member")
            for attribute in unbuilt:
                _, column, key = self.DIMENSION_SOURCES[attribute]
                self.__dict__[attribute] = self._members(attribute, marked.select(F.col(key).alias(column)))
            grouped = marked.where("_belongs").drop("_belongs")
        else:
            grouped = rows.where(belongs).groupBy(*keys).agg(*measures)
        for key, attribute in wanted.items():
            named = grouped.withColumnRenamed(key, "_member")
            grouped = lookup_key(named, getattr(self, attribute), "_member").drop("_member")
        return grouped

    @cached_property
    def fact_country_coverage(self) -> DataFrame:
        return self.fact("fact_country_coverage")

    @cached_property
    def fact_global_pathogen(self) -> DataFrame:
        return self.fact("fact_global_pathogen")

    @cached_property
    def fact_global_amr(self) -> DataFrame:
        return self.fact("fact_global_amr")

    @cached_property
    def fact_system_capacity(self) -> DataFrame:
        return self.windowed(self.silver.cta_reporting_status).select(
            "year", "total_ctas", "enrolled_ctas", "reporting_any_bci", "reporting_80_ast"
        )

    @cached_property
    def fact_current_indicators(self) -> DataFrame:
        return self.silver.system_indicators.select("indicator", "status", "cta_count", "percentage")

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in DIMENSIONS + FACTS]


class WrittenStar(Star):
    """A star schema read back from written Gold tables."""

    def __init__(self, spark: SparkSession, gold_root: str, start: int = WINDOW_START, end: int = WINDOW_END):
        self.spark = spark
        self.root = gold_root
        self.start = start
        self.end = end

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}").select(*TABLE_COLUMNS[name])

    def fact(self, name: str, keys: tuple[str, ...] | None = None) -> DataFrame:
        return self.table(name)

    def aggregate(self, name: str, keys: list[str], *measures: Column) -> DataFrame:
        return self.table(name).groupBy(*keys).agg(*measures)

    def _dimension(self, name: str, key: str, value: str) -> Dimension:
        return Dimension.of(self._read(name), key, value)

    @cached_property
    def dim_year(self) -> DataFrame:
        return self._read("dim_year")

    @cached_property
    def geography(self) -> Dimension:
        return self._dimension("dim_geography", "geography_id", "country")

    @cached_property
    def infection(self) -> Dimension:
        return self._dimension("dim_infection", "infection_id", "specimen")

    @cached_property
    def pathogen(self) -> Dimension:
        return self._dimension("dim_pathogen", "pathogen_id", "pathogen")

    @cached_property
    def antibiotic(self) -> Dimension:
        return self._dimension("dim_antibiotic", "antibiotic_id", "antibiotic")

    @cached_property
    def fact_country_coverage(self) -> DataFrame:
        return self._read("fact_country_coverage")

    @cached_property
    def fact_global_pathogen(self) -> DataFrame:
        return self._read("fact_global_pathogen")

    @cached_property
    def fact_global_amr(self) -> DataFrame:
        return self._read("fact_global_amr")

    @cached_property
    def fact_system_capacity(self) -> DataFrame:
        return self._read("fact_system_capacity")

    @cached_property
    def fact_current_indicators(self) -> DataFrame:
        return self._read("fact_current_indicators")


# Jobs: each builds one Gold table from the landing zone and writes it.

TABLE_COLUMNS = {
    "dim_year": ["year"],
    "dim_geography": ["geography_id", "country"],
    "dim_infection": ["infection_id", "specimen"],
    "dim_pathogen": ["pathogen_id", "pathogen"],
    "dim_antibiotic": ["antibiotic_id", "antibiotic"],
    "fact_country_coverage": [
        "year",
        "geography_id",
        "infection_id",
        "bcis_per_million",
        "isolates",
        "isolates_per_million",
        "isolates_with_ast",
        "ast_result",
    ],
    "fact_global_pathogen": [
        "year",
        "infection_id",
        "pathogen_id",
        "ctas_reported_bcis",
        "ctas_reported_bcis_ast_80",
        "total_bcis",
        "total_bcis_ast",
        "rate_median",
    ],
    "fact_global_amr": [
        "year",
        "infection_id",
        "pathogen_id",
        "antibiotic_id",
        "total_bcis",
        "total_bcis_ast",
        "rate_min",
        "rate_q1",
        "rate_median",
        "rate_q3",
        "rate_max",
    ],
    "fact_system_capacity": ["year", "total_ctas", "enrolled_ctas", "reporting_any_bci", "reporting_80_ast"],
    "fact_current_indicators": ["indicator", "status", "cta_count", "percentage"],
}

# Facts are written partitioned by year, so readers of a year range prune files.
PARTITIONED_BY_YEAR = {"fact_country_coverage", "fact_global_pathogen", "fact_global_amr", "fact_system_capacity"}


def write_gold_table(star: Star, name: str) -> DataFrame:
    """Write one table on its own and read it back.

    It does not become part of the current Gold, whose keys belong to the
    dimensions and facts of one complete build.
    """
    return _written(star.spark, star.table(name).select(*TABLE_COLUMNS[name]), name)


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{new_run_root(spark, 'gold')}/{name}"
    overwrite_table(df, path, ["year"] if name in PARTITIONED_BY_YEAR else None)
    return spark.read.parquet(path).select(*df.columns)


def _gold(spark: SparkSession, source_dir: str, name: str, start: int, end: int) -> DataFrame:
    return write_gold_table(Star.from_landing(spark, source_dir, start, end), name)


def dim_year(spark: SparkSession, source_dir: str, start: int = WINDOW_START, end: int = WINDOW_END) -> DataFrame:
    """Every year of the reporting window, with or without data."""
    return _written(spark, year_range(spark, start, end), "dim_year")


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries of the cleaned coverage rows with dense keys."""
    return _gold(spark, source_dir, "dim_geography", WINDOW_START, WINDOW_END)


def dim_infection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Specimen codes of the cleaned coverage rows with dense keys."""
    return _gold(spark, source_dir, "dim_infection", WINDOW_START, WINDOW_END)


def dim_pathogen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pathogens of the pathogen-by-antibiotic rows with dense keys."""
    return _gold(spark, source_dir, "dim_pathogen", WINDOW_START, WINDOW_END)


def dim_antibiotic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-empty antibiotics of the pathogen-by-antibiotic rows with dense keys."""
    return _gold(spark, source_dir, "dim_antibiotic", WINDOW_START, WINDOW_END)


def fact_country_coverage(spark: SparkSession, source_dir: str, start: int = WINDOW_START, end: int = WINDOW_END) -> DataFrame:
    """Coverage rows in the window with geography and infection keys."""
    return _gold(spark, source_dir, "fact_country_coverage", start, end)


def fact_global_pathogen(spark: SparkSession, source_dir: str, start: int = WINDOW_START, end: int = WINDOW_END) -> DataFrame:
    """Infection-by-pathogen rows in the window with keys, keeping only the median rate."""
    return _gold(spark, source_dir, "fact_global_pathogen", start, end)


def fact_global_amr(spark: SparkSession, source_dir: str, start: int = WINDOW_START, end: int = WINDOW_END) -> DataFrame:
    """Pathogen-by-antibiotic rows in the window with infection, pathogen and antibiotic keys."""
    return _gold(spark, source_dir, "fact_global_amr", start, end)


def fact_system_capacity(spark: SparkSession, source_dir: str, start: int = WINDOW_START, end: int = WINDOW_END) -> DataFrame:
    """Yearly CTA enrolment and reporting counts in the window."""
    return _gold(spark, source_dir, "fact_system_capacity", start, end)


def fact_current_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """The implementation-indicator snapshot, without a year."""
    return _gold(spark, source_dir, "fact_current_indicators", WINDOW_START, WINDOW_END)
