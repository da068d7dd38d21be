from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from annalake import session
from tests.llm.support import get_executed_plan


@pytest.fixture(scope="package", autouse=True)
def production_settings(spark: SparkSession) -> Iterator[None]:
    """Enable whole-stage code generation to match production sessions."""
    original_value = spark.conf.get("spark.sql.codegen.wholeStage")
    spark.conf.set("spark.sql.codegen.wholeStage", "true")
    yield
    spark.conf.set("spark.sql.codegen.wholeStage", original_value)


@pytest.fixture
def written_steps(monkeypatch: pytest.MonkeyPatch) -> list[tuple[str, list[str], int]]:
    """Record the executed plan, columns and row count of each intermediate table that a test writes."""
    steps, original_copy_into = [], session._copy_into

    def spy_copy_into(folder: str | None, df: DataFrame) -> DataFrame:
        written_df = original_copy_into(folder, df)
        steps.append((get_executed_plan(df), df.columns, written_df.count()))
        return written_df

    monkeypatch.setattr(session, "_copy_into", spy_copy_into)
    return steps
