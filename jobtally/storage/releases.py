"""Versioned table releases, with overwrite protection and a pointer to the latest release."""

import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from jobtally.storage.manifest import Manifest

# Supported vintage label formats.
YEARLY_VINTAGE_PATTERN = r"[0-9]{4}"
MONTHLY_VINTAGE_PATTERN = r"[0-9]{4}-(0[1-9]|1[0-2])"


class ReleaseExistsError(FileExistsError):
    """Raised when a release already exists and overwriting is disabled."""


class Release(NamedTuple):
    """A release identifier: the period its data covers and the version within that period."""

    vintage: str
    version: str


class ReleaseStore:
    """Stores all releases of one table. A release's data and the latest pointer are committed atomically."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        vintage_pattern: str = MONTHLY_VINTAGE_PATTERN,
    ) -> None:
        self.spark = spark
        self.manifest = Manifest(spark, root)
        self._vintage_form = vintage_pattern

    def check_publishable(self, release: Release, *, overwrite: bool = False) -> None:
        """Run the validation from ``publish`` so that callers can fail fast, before computing any data."""
        if not re.fullmatch(self._vintage_form, release.vintage):
            raise ValueError(
                f"vintage {release.vintage!r} does not have the form {self._vintage_form}"
            )
        if not overwrite and release in self.releases():
            raise ReleaseExistsError(
                f"release {' '.join(release)} exists already in {self.manifest.root}"
            )

    def publish(
        self,
        df: DataFrame,
        vintage: str,
        version: str = "v1",
        *,
        latest: bool = True,
        overwrite: bool = False,
    ) -> Release:
        """Write a DataFrame as a release, leaving all other releases unchanged."""
        self.check_publishable(Release(vintage, version), overwrite=overwrite)
        folder = self.manifest.new_folder()
        df.write.parquet(self.manifest.locate(folder))

        state = self.manifest.read()
        versions = state.setdefault("releases", {}).setdefault(vintage, {})
        versions[version] = {"folder": folder, "schema": df.schema.jsonValue()}
        if latest:
            state["latest"] = [vintage, version]
        self.manifest.commit(state)
        return Release(vintage, version)

    def releases(self) -> list[Release]:
        """List all committed releases, sorted by vintage and version."""
        by_vintage = self.manifest.read().get("releases", {})
        return sorted(
            Release(vintage, version)
            for vintage in by_vintage
            for version in by_vintage[vintage]
        )

    def latest(self) -> Release | None:
        """Return the release marked as latest, or None if there is none."""
        pointer = self.manifest.read().get("latest")
        return Release(*pointer) if pointer else None

    def locate(self, release: Release | None = None) -> tuple[str, StructType]:
        """Return the path and schema of a release, defaulting to the latest."""
        state = self.manifest.read()
        try:
            vintage, version = release or state["latest"]
            entry = state["releases"][vintage][version]
        except KeyError:
            raise FileNotFoundError(
                f"{self.manifest.root} has no {release or 'latest release'}"
            ) from None
        return self.manifest.locate(entry["folder"]), StructType.fromJson(
            entry["schema"]
        )

    def read(self, release: Release | None = None) -> DataFrame:
        """Read a release, defaulting to the latest."""
        folder, schema = self.locate(release)
        return self.spark.read.schema(schema).parquet(folder)

    def inventory(self, *agg_exprs: Column) -> DataFrame:
        """Return one row per release, including empty ones, with its identifier, latest flag and aggregates."""
        releases, latest = self.releases(), self.latest()
        if not releases:
            raise FileNotFoundError(f"{self.manifest.root} has no releases")
        summary_dfs = [
            self.read(release).agg(
                lit(release.vintage).alias("vintage"),
                lit(release.version).alias("version"),
                lit(release == latest).alias("is_latest"),
                *agg_exprs,
            )
            for release in releases
        ]
        return reduce(DataFrame.unionByName, summary_dfs)
