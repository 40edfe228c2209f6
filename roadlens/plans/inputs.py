"""Loading the exports once per job, as landed and as cleaned."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roadlens import session
from roadlens.operators import cleaning
from roadlens.schemas import PEOPLE_KEPT, VEHICLES_KEPT
from roadlens.sources import tables


@dataclass
class Exports:
    """The crash, person, vehicle and region exports of one folder."""

    spark: SparkSession
    folder: str

    def __post_init__(self):
        session.prepare(self.spark)

    @cached_property
    def crashes(self) -> DataFrame:
        return tables.landed(self.spark, self.folder, "crashes")

    @cached_property
    def people(self) -> DataFrame:
        return tables.landed(self.spark, self.folder, "people")

    @cached_property
    def vehicles(self) -> DataFrame:
        return tables.landed(self.spark, self.folder, "vehicles")

    @cached_property
    def regions(self) -> DataFrame:
        return tables.landed(self.spark, self.folder, "regions")

    @cached_property
    def cleaned_crashes(self) -> DataFrame:
        return cleaning.clean_crashes(self.crashes)

    @cached_property
    def cleaned_people(self) -> DataFrame:
        return cleaning.clean_people(self.people, self.cleaned_crashes)

    @cached_property
    def cleaned_vehicles(self) -> DataFrame:
        return cleaning.clean_vehicles(self.vehicles, self.cleaned_crashes)

    # Reports that join people or vehicles with cleaned crashes anyway start from these.
    # From cleaned ones, they would read the wide crash table again for each.

    @cached_property
    def unmatched_people(self) -> DataFrame:
        """Cleaned people, and those whose crash did not survive."""
        return self.people.select(*PEOPLE_KEPT)

    @cached_property
    def unmatched_vehicles(self) -> DataFrame:
        """Cleaned vehicles, and those whose crash did not survive."""
        return self.vehicles.where("make is not null").select(*VEHICLES_KEPT)


@dataclass
class CleanZone:
    """Cleaned crashes, people, vehicles and regions read from a cleaned zone."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        session.prepare(self.spark)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}")

    @cached_property
    def cleaned_crashes(self) -> DataFrame:
        return self._read("crashes")

    @cached_property
    def cleaned_people(self) -> DataFrame:
        return self._read("people")

    @cached_property
    def cleaned_vehicles(self) -> DataFrame:
        return self._read("vehicles")

    @cached_property
    def regions(self) -> DataFrame:
        return self._read("regions")
