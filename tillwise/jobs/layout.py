"""Directory layout for job outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillwise.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class OutputFolder:
    """An output directory with a fixed path per output, so a rerun overwrites only its own outputs."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> OutputFolder:
        """Return the folder at ``root``, defaulting to a scratch directory scoped to the Spark application."""
        return cls(root or new_scratch_path(spark, "outputs"))

    def table(self, name: str) -> str:
        """Return the path of a saved table."""
        return f"{self.root}/{name}"

    def document(self, name: str) -> str:
        """Return the path of a Markdown document."""
        return f"{self.root}/{name}.md"

    def report(self, name: str) -> str:
        """Return the path of a JSON metrics report."""
        return f"{self.root}/{name}.json"
