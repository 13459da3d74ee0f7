"""The books: stored tables plus the tables derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbooks.functions.money import NET_PERCENT
from crewbooks.functions.spread import parts_for, spread
from crewbooks.operators.crew import crew_pairs
from crewbooks.session import checkpoint_root
from crewbooks.operators.payroll import monthly_totals, split_wages
from crewbooks.operators.pricing import priced_jobs
from crewbooks.sources.tables import INPUT_TABLES, load_tables


class Books:
    """Stored tables by name, with prices, crews and wages derived on demand.

    Derived tables are lazy DataFrames; nothing runs until an action.
    """

    def __init__(self, tables: dict[str, DataFrame], net_percent: int = NET_PERCENT):
        self.tables = tables
        self.net_percent = net_percent

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str, names=INPUT_TABLES) -> "Books":
        return cls(load_tables(spark, base_dir, names))

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def materialize(self) -> "Books":
        """Write the derived priced jobs, crew pairs and dated wages once to
        the shared checkpoint folder, so a job that reads them several times
        (corrections against prices and wages, drift checks) scans them
        instead of re-deriving them from the stored tables each time."""
        spark = self.tables["jobs"].sparkSession
        checkpoint_root(spark)
        for name in ("priced", "pairs", "dated_wages"):
            df = getattr(self, name).persist()
            self.__dict__[name] = df.checkpoint()
            df.unpersist()
        for name in ("costs", "wages", "totals"):
            self.__dict__.pop(name, None)
        return self

    @cached_property
    def priced(self) -> DataFrame:
        """Priced jobs with their job, type and materials columns."""
        t = self.tables
        return priced_jobs(spread(t["jobs"], "id"), t["expendables"], t["job_types"])

    @cached_property
    def costs(self) -> DataFrame:
        """Prices of jobs with a known type and a materials row."""
        return self.priced.select("job_id", "cost")

    @cached_property
    def pairs(self) -> DataFrame:
        """Distinct crew pairs of known workers."""
        return crew_pairs(self.tables["executants"], self.tables["workers"], parts=parts_for(self.tables["executants"]))

    @cached_property
    def known_pairs(self) -> DataFrame:
        """Distinct crew pairs of known workers on known jobs: the crew
        pairs (already partitioned by job) restricted to known job ids."""
        jobs = self.tables["jobs"].select(F.col("id").alias("job"))
        return self.pairs.join(jobs, "job", "left_semi")

    @cached_property
    def dated_wages(self) -> DataFrame:
        """Wage rows carrying their job's date and type name."""
        return split_wages(self.priced.select("job_id", "cost", "date", "type_name"), self.pairs,
                           carry=("date", "type_name"))

    @cached_property
    def wages(self) -> DataFrame:
        """One wage row per crew pair of a priced job."""
        return self.dated_wages.select("worker_id", "job_id", "wage")

    @cached_property
    def totals(self) -> DataFrame:
        """Net and gross pay per worker and calendar month."""
        return monthly_totals(self.dated_wages, net_percent=self.net_percent)
