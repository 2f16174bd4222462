"""Table lineage from the audit log: upstream dependencies and downstream propagation of personal data.

Lineage paths may have any length and may contain cycles. Each traversal iteration is materialized to shared storage,
which keeps query plans short and tolerates executor loss. Iterations double the distance covered along a path.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    row_number,
    sort_array,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from folioguard.functions.columns import let, named_struct
from folioguard.operators.audit import (
    flatten_audit_events,
    get_read_events,
    is_successful_event,
)
from folioguard.operators.relational import (
    broadcast_or_dedup_join,
    lookup_join,
    single_row_df,
    split_by_key_bitmap,
    union_all,
)
from folioguard.session import materialize

_DERIVE_ACTION = "deriveTable"
_TAG_ACTION = "setColumnTag"
_MIN_TIMESTAMP = -(2**63)
_MAX_HOPS = 2**31
# Maximum number of ancestors from which a table keeps shortcut edges.
_MAX_SHORTCUTS = 8
# Approximate limit on the paths generated per known pair in one all-pairs iteration.
_PATHS_PER_PAIR = 16


def materialize_catalog_changes(audit_log: DataFrame) -> DataFrame:
    """Materialize the log's small subset of derivation and tagging events so that consumers share one scan."""
    return materialize(
        audit_log.where(col("action_name").isin(_DERIVE_ACTION, _TAG_ACTION))
    )


def get_lineage_edges(audit_log: DataFrame) -> DataFrame:
    """Return one timestamped ``source`` to ``target`` edge per successful derivation, excluding self-loops."""
    derive_events = flatten_audit_events(audit_log).where(
        is_successful_event() & (col("action_name") == _DERIVE_ACTION)
    )
    edges = derive_events.selectExpr(
        "source_table AS source", "table_accessed AS target", "event_time"
    )
    return edges.where("source != target")


def get_tagged_tables(audit_log: DataFrame) -> DataFrame:
    """Return the ``table_name`` of each successful column tagging event."""
    tag_events = flatten_audit_events(audit_log).where(
        is_successful_event() & (col("action_name") == _TAG_ACTION)
    )
    return tag_events.selectExpr("table_accessed AS table_name").dropna()


def find_upstream_tables(edges: DataFrame) -> DataFrame:
    """Return all upstream tables of each table, with the minimum ``depth`` and an ``is_origin`` flag."""
    direct_edges, edge_count = _store(
        edges.select("source", "target", lit(1).alias("depth")).distinct(), count("*")
    )
    layers = [direct_edges]
    max_depth = 1
    frontier_size = edge_count
    while frontier_size:
        # Any longer shortest path starts with a frontier path, one of the longest found so far. Extend the frontier
        # by all known paths, unless it is so large that a shorter stride is needed to keep the join small.
        known_paths = union_all(layers)
        stride = max(
            1, min(max_depth, max_depth * _PATHS_PER_PAIR * edge_count // frontier_size)
        )
        frontier = (
            layers[-1]
            .where(col("depth") == max_depth)
            .selectExpr("source", "target AS via")
        )
        extensions = known_paths.where(col("depth") <= stride).selectExpr(
            "source AS via", "target", f"depth + {max_depth} AS depth"
        )
        candidates = (
            lookup_join(frontier, extensions, ["via"])
            .where("source != target")
            .drop("via")
        )
        # Avoid shuffling the paths of sources whose traversal has finished.
        active_paths, _ = split_by_key_bitmap(known_paths, frontier, ["source"])
        shortest_paths = (
            candidates.unionByName(active_paths)
            .groupBy("source", "target")
            .agg(F.min("depth").alias("depth"))
        )
        layer, frontier_size = _store(
            shortest_paths.where(col("depth") > max_depth),
            count_if(col("depth") == max_depth + stride),
        )
        layers.append(layer)
        max_depth += stride
    derived_tables = direct_edges.selectExpr(
        "target AS source", "true AS is_derived"
    ).distinct()
    return lookup_join(
        union_all(layers), derived_tables, ["source"], "left"
    ).selectExpr(
        "target AS table_name",
        "source AS upstream_table",
        "depth",
        "is_derived IS NULL AS is_origin",
    )


def find_related_tables(edges: DataFrame, table: str) -> DataFrame:
    """Return the tables related to ``table``, with ``direction`` ('upstream' or 'downstream') and minimum ``depth``.

    This keeps one row per table and direction, whereas ``find_upstream_tables`` lists every related pair.
    """

    def make_node(direction: str, name: Column) -> Column:
        return named_struct(direction=lit(direction), table_name=name)

    source, target = col("source"), col("target")
    directions = {"downstream": (source, target), "upstream": (target, source)}
    directed_edges = (
        named_struct(
            source=make_node(direction, start), target=make_node(direction, end)
        )
        for direction, (start, end) in directions.items()
    )
    start_nodes = explode(
        array(*(make_node(direction, lit(table)) for direction in directions))
    )
    distances = _propagate_min_labels(
        seeds=single_row_df(edges.sparkSession).select(
            start_nodes.alias("table_name"), expr("0L AS label")
        ),
        links=edges.select(
            inline(array(*directed_edges)), "event_time", expr("1L AS link")
        ),
        cross=_add_hops,
        chain=_add_hops,
    )
    return distances.where("label > 0").selectExpr(
        "table_name.*", "int(label) AS depth"
    )


def find_untagged_copies(edges: DataFrame, tagged_tables: DataFrame) -> DataFrame:
    """Return untagged tables derived from a tagged table, with the nearest ``tagged_source`` and its ``hops``."""
    nearest_sources = _propagate_min_labels(
        seeds=tagged_tables.selectExpr(
            "table_name", "named_struct('hops', 0L, 'source', table_name) AS label"
        ),
        links=edges.withColumn("link", lit(1).cast("long")),
        cross=lambda label, hops: label.withField("hops", label["hops"] + hops),
        chain=_add_hops,
    )
    return nearest_sources.where("label.hops > 0").selectExpr(
        "table_name", "label.source AS tagged_source", "int(label.hops) AS hops"
    )


def find_exposed_tables(edges: DataFrame, origin: str) -> DataFrame:
    """Return the tables that received data from ``origin``, with the earliest exposure time as ``exposed_at``.

    A derivation propagates data only if its source was exposed at or before the time of the derivation.
    """
    seed_df = single_row_df(edges.sparkSession)
    event_micros = unix_micros("event_time")
    exposures = _propagate_min_labels(
        seeds=seed_df.select(
            lit(origin).alias("table_name"), lit(_MIN_TIMESTAMP).alias("label")
        ),
        links=edges.withColumn(
            "link", named_struct(leaves=event_micros, arrives=event_micros)
        ),
        cross=lambda exposed_at, link: when(
            exposed_at <= link["leaves"], link["arrives"]
        ),
        chain=lambda first, second: when(
            first["arrives"] <= second["leaves"],
            named_struct(leaves=first["leaves"], arrives=second["arrives"]),
        ),
    )
    downstream_tables = exposures.where(col("table_name") != origin)
    return downstream_tables.select(
        "table_name", timestamp_micros("label").alias("exposed_at")
    )


def find_derived_data_readers(audit_log: DataFrame, origin: str) -> DataFrame:
    """Summarize successful reads per exposed table and user since the table received data from ``origin``."""
    exposed_tables = find_exposed_tables(get_lineage_edges(audit_log), origin)
    successful_reads = get_read_events(audit_log).where(is_successful_event())
    events = successful_reads.selectExpr(
        "event_id", "event_time", "user_email", "table_accessed AS table_name"
    )
    return (
        broadcast_or_dedup_join(events, exposed_tables, ["table_name"])
        .where("event_time >= exposed_at")
        .groupBy("table_name", "user_email", "exposed_at")
        .agg(
            count_distinct("event_id").alias("read_count"),
            F.min("event_time").alias("first_read"),
            F.max("event_time").alias("last_read"),
        )
    )


def _add_hops(first: Column, second: Column) -> Column:
    # Without a limit, the hop count of a shortcut around a cycle would keep doubling until it overflows.
    return when(first + second < _MAX_HOPS, first + second)


def _propagate_min_labels(
    seeds: DataFrame,
    links: DataFrame,
    cross: Callable[[Column, Column], Column],
    chain: Callable[[Column, Column], Column],
) -> DataFrame:
    """Propagate each seed's ``label`` along links until every table has the minimum label that can reach it.

    ``cross(label, link)`` returns the label after traversing a link, and ``chain(first, second)`` composes two links;
    both return null if the path is invalid. Each iteration propagates newly improved labels over one link and all
    labels over the shortcuts. Shortcuts start as direct links and are composed pairwise after every iteration (path
    doubling). A shortcut to a shallow ancestor, such as a lookup table, cannot be extended and is dropped, so the
    deepest parents remain and only the ends of long paths stay in the traversal.
    """
    age = (-unix_micros(F.max("event_time"))).alias("age")
    links = materialize(links.groupBy("source", "target", "link").agg(age))
    recency_rank = row_number().over(
        Window.partitionBy("target").orderBy("age", "source", "link")
    )
    latest_links = links.withColumn("place", recency_rank).where(
        col("place") <= _MAX_SHORTCUTS
    )
    messages = [
        seeds,
        latest_links.selectExpr(
            "target AS table_name", "array(struct(age, source, link)) AS shortcuts"
        ),
    ]
    state = seeds.limit(0)

    link = col("link")
    message_cols = col("target").alias("table_name"), cross(col("label"), link).alias(
        "label"
    )
    chained_shortcuts = transform(
        "shortcuts",
        lambda shortcut: shortcut.withField("link", chain(shortcut["link"], link)),
    )
    valid_shortcuts = F.filter(
        chained_shortcuts, lambda shortcut: isnotnull(shortcut["link"])
    ).alias("shortcuts")
    agg_exprs = [
        expr("least(min(label), min(held)) AS label"),
        expr("least(min(label), min(held)) IS DISTINCT FROM min(held) AS improved"),
        let(sort_array(flatten(collect_list("shortcuts"))), _limit_shortcuts).alias(
            "shortcuts"
        ),
    ]
    while True:
        current_labels = state.selectExpr("table_name", "label AS held")
        merged = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            messages,
            current_labels,
        )
        merged = (
            merged.groupBy("table_name")
            .agg(*agg_exprs)
            .where("label IS NOT NULL OR size(shortcuts) > 0")
        )
        state, improved_count = _store(merged, count_if("improved"))
        if not improved_count:
            return state.where("label IS NOT NULL").select("table_name", "label")
        source_state = state.withColumnRenamed("table_name", "source")
        shortcuts = state.selectExpr("table_name AS target", "inline(shortcuts)")
        messages = [
            lookup_join(links, source_state.where("improved"), ["source"]).select(
                *message_cols
            ),
            lookup_join(shortcuts, source_state, ["source"]).select(
                *message_cols, valid_shortcuts
            ),
        ]


def _limit_shortcuts(shortcuts: Column) -> Column:
    """Keep the first shortcut from each of the first ``_MAX_SHORTCUTS`` distinct sources."""
    sources = F.slice(array_distinct(shortcuts["source"]), 1, _MAX_SHORTCUTS)
    return transform(
        sources,
        lambda source: F.filter(
            shortcuts, lambda shortcut: shortcut["source"] == source
        )[0],
    )


def _store(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize one iteration and observe a count metric in the same job."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get.get("measure", 0)
