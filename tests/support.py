"""Test helpers for building small input tables and comparing results."""

import random
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from folioguard.operators.inference import Model
from folioguard.plans.catalog import discover_queries
from folioguard.plans.defaults import REPORT_TIME
from folioguard.session import session_settings
from folioguard.sources.tables import TABLE_SCHEMAS
from folioguard.sources.tenant import TenantSchema

NOW = REPORT_TIME


def time_ago(**duration) -> datetime:
    """Return the timestamp the given duration before the fixed test time, ``NOW``."""
    return NOW - timedelta(**duration)


def make_arrow_table(table_or_ddl: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, given a table name or DDL schema. Missing dict keys become null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(table_or_ddl, table_or_ddl))
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert all(record.keys() <= set(arrow_schema.names) for record in records)
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark: SparkSession, table_or_ddl: str, rows) -> DataFrame:
    """Build a DataFrame from the same inputs as ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(table_or_ddl, rows))


class InputTables:
    """A folder of input tables that tests append to, one Parquet file at a time."""

    def __init__(self, root: Path):
        self.root, self.folder = root, str(root)
        for table in TABLE_SCHEMAS:
            (root / f"{table}.parquet").mkdir(parents=True)

    def add(self, table: str, rows) -> None:
        folder = self.root / f"{table}.parquet"
        arrow_table = (
            rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows)
        )
        pq.write_table(
            arrow_table, folder / f"part-{len(list(folder.iterdir())):04}.parquet"
        )


def make_audit_event(
    number: int,
    at: datetime,
    action="getTable",
    user="ada@example.com",
    table="t",
    status=200,
    **params,
) -> dict:
    """Build a synthetic access audit log row."""
    return {
        "event_id": number,
        "event_time": at,
        "user_identity": {"email": user},
        "action_name": action,
        "request_params": [("full_name_arg", table), *params.items()],
        "response": {"status_code": status},
        "logged_at": at,
    }


def register_prompts(tables: InputTables, aliases: dict[str, dict[str, int]]) -> None:
    """Register each prompt's aliases and all of its versions up to the highest aliased version."""
    versions = [
        (name, n + 1, "t", None, None, NOW)
        for name, targets in aliases.items()
        for n in range(max(targets.values()))
    ]
    alias_updates = [
        (name, alias, version)
        for name, targets in aliases.items()
        for alias, version in targets.items()
    ]
    tables.add("prompt_versions", versions)
    tables.add(
        "prompt_aliases",
        [(move_id, *update, NOW, None) for move_id, update in enumerate(alias_updates)],
    )


class CallCounter:
    """File-backed counter for model calls made on the executors."""

    def __init__(self, folder: Path):
        self.path = folder / f"calls-{len(list(folder.iterdir()))}"
        self.path.touch()

    def model(self, model_fn: Callable[..., str], **settings) -> Model:
        path = self.path

        def counted_call(prompt: str, **options) -> str:
            with path.open("a") as log:
                log.write(".")
            return model_fn(prompt, **options)

        return Model(counted_call, **settings)

    def take(self) -> int:
        """Return the call count and reset it to zero."""
        count = len(self.path.read_text())
        self.path.write_text("")
        return count


def delete_last_commit(schema: TenantSchema) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    latest = max(
        Path(schema.location).glob("checkpoints/*/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    latest.unlink()
    latest.with_name(f".{latest.name}.crc").unlink(missing_ok=True)


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a result as a list of dicts, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return table.to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    records = collect_records(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in records),
        key=lambda row: [(cell is not None, cell) for cell in row],
    )


def keyed(df: DataFrame, key: str, column: str | None = None) -> dict:
    """Map each key to its row, or to the value of ``column`` if given. Keys must be unique."""
    records = collect_records(df)
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row[column] if column else row for row in records}


def random_texts(
    tokens, separator: str = "", count: int = 3000, max_tokens: int = 14
) -> list[str]:
    """Generate strings by joining randomly sampled tokens, with a fixed seed for reproducibility."""
    rng = random.Random(0)
    return [
        separator.join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(count)
    ]


def evaluate_column_function(
    spark: SparkSession, column_fn, values, data_type: str = "string"
) -> list:
    """Apply a column function to each value, running it in Spark tasks to avoid constant folding."""
    input_df = make_dataframe(
        spark, f"n int, value {data_type}", list(enumerate(values))
    ).repartition(2)
    result = column_fn(col("value"))
    column = (
        result
        if isinstance(result, Column)
        else struct(*(expr.alias(name) for name, expr in result.items()))
    )
    results_by_index = keyed(
        input_df.select("n", column.alias("result")), "n", "result"
    )
    return [results_by_index[n] for n in range(len(values))]


def run_queries_concurrently(
    request, spark: SparkSession, folder: str, settings: Mapping[str, str] | None = None
) -> Iterator[dict[str, Future]]:
    """Yield a future for the query of each test using the calling fixture. Each query gets its own session."""

    def run_query(name: str) -> pa.Table:
        session = spark.newSession()
        with session_settings(session, settings or {}):
            return discover_queries()[name](session, folder).toArrow()

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


def run_duckdb_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a folder of Parquet tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles are rounded to 11 decimal places."""
    actual_rows, expected_rows = (
        Counter(
            map(
                _round_if_float,
                data if isinstance(data, list) else collect_records(data),
            )
        )
        for data in (actual, expected)
    )
    extra, missing = (
        sorted((repr(row)[:900] for row in diff))
        for diff in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return the total data size of its shuffle exchanges, in bytes."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def _round_if_float(value):
    if isinstance(value, dict):
        return tuple((name, _round_if_float(item)) for name, item in value.items())
    if isinstance(value, list | tuple):
        return tuple(map(_round_if_float, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return round(value, 11) if isinstance(value, float) else value
