"""Allow or block URLs by manual rules and learned path templates, using the DataFrame API.

Each host's paths form a prefix tree. Variable segments are replaced with wildcards, and siblings
with similar junk rates are merged. Each remaining path is a template with aggregated label counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.llm.corpus import lower_ascii, null_to_empty
from viewrank.operators.joins import join_lookup
from viewrank.sources.scratch import materialize, release, materialize_and_release

WILDCARD = "*"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Matches hexadecimal tokens containing a digit, such as hashes and UUIDs, and runs of digits.
_VARIABLE_TOKEN_PATTERN = (
    r"\b(?=[a-fA-F-]{0,32}[0-9])[0-9a-fA-F][0-9a-fA-F-]{7,127}\b|[0-9]+"
)
_SHAPE = ["host", "shape_id"]
_FORK = ["host", "parent"]


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains with the path prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule as it is written, such as `example.org/es/`."""
        return self.host + self.path

    def decision(self) -> Column:
        """Return a struct of `rule` and `verdict` if `host` and `path` match, otherwise null."""
        host = F.col("host")
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        result = F.struct(
            F.lit(self.name).alias("rule"), F.lit(self.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(self.path), result)


def _parse_urls(df: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return (
        df.select(
            *passthrough_cols, lower_ascii(host).alias("host"), path.alias("path")
        )
        .withColumn(
            "shape", F.regexp_replace("path", _VARIABLE_TOKEN_PATTERN, WILDCARD)
        )
        .withColumn("shape_id", F.xxhash64("shape"))
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _build_path_tree(shapes: DataFrame, min_support: int) -> DataFrame:
    """Return one row per path shape and `depth`, with its `segment`, `node` ID and `parent` ID."""
    segments = shapes.select(
        "*", F.posexplode(F.split("shape", "/")).alias("depth", "segment")
    )
    segment_keys = ["host", "depth", "segment"]
    support = segments.groupBy(segment_keys).agg(F.sum("pages").alias("support"))
    frequent_segments = materialize(support.filter(F.col("support") >= min_support))
    is_variable = F.col("support").isNull() & (F.col("segment") != "")
    segment_hash = F.xxhash64("depth", "segment")
    prefix_window = Window.partitionBy(_SHAPE).orderBy("depth")
    tree = (
        join_lookup(
            segments.drop("shape"),
            frequent_segments,
            segment_keys,
            "left",
            spread_by=["shape_id"],
        )
        .withColumn(
            "segment", F.when(is_variable, WILDCARD).otherwise(F.col("segment"))
        )
        .withColumn("node", F.bit_xor(segment_hash).over(prefix_window))
        .withColumn("parent", F.col("node").bitwiseXOR(segment_hash))
    )
    return materialize_and_release(frequent_segments, tree)


def _find_mergeable_nodes(tree: DataFrame, max_z: float) -> DataFrame:
    """Find nodes to merge, using a two-proportion z-test against the most-labelled sibling."""
    node_counts = tree.groupBy(*_FORK, "node").agg(*_sum_columns("labelled", "junk"))
    baseline = F.max(F.struct("labelled", "junk", "node")).alias("trunk")
    with_baseline = join_lookup(
        node_counts, node_counts.groupBy(_FORK).agg(baseline), _FORK, spread_by=["node"]
    )
    n_node, n_baseline = (
        F.col(name).cast("double") for name in ("labelled", "trunk.labelled")
    )
    pooled_junk = F.col("junk") + F.col("trunk.junk")
    scaled_diff = F.col("junk") * n_baseline - F.col("trunk.junk") * n_node
    is_similar = scaled_diff**2 * (
        n_node + n_baseline
    ) <= max_z**2 * n_node * n_baseline * pooled_junk * (
        n_node + n_baseline - pooled_junk
    )
    mergeable = with_baseline.filter(
        is_similar & (F.col("node") != F.col("trunk.node"))
    )
    return mergeable.select(
        "host", F.explode(F.array("node", "trunk.node")).alias("node")
    ).distinct()


def learn_templates(
    labelled_urls: DataFrame,
    min_support: int = 3,
    max_z: float = 2.5,
    prior_weight: float = 4.0,
) -> DataFrame:
    """Learn a `template` and its smoothed `junk_share` for each `host` and path `shape_id`.

    `labelled_urls` has a row for every crawled `url`, with `junk` true, false or null for unknown.
    Numbers and hexadecimal tokens are treated as variable, as are segments that occur at a given
    depth in fewer than `min_support` of a host's pages. A node is merged with its most-labelled
    sibling if their junk rates are within `max_z` standard errors. Smoothing uses `prior_weight`
    pseudo-counts to shrink each template's rate towards the rate for the rest of its host, that
    rate towards the global rate, and the global rate towards zero.
    """
    shapes = materialize(
        _parse_urls(labelled_urls, "junk")
        .groupBy(*_SHAPE, "shape")
        .agg(
            F.count("*").alias("pages"),
            F.count("junk").alias("labelled"),
            F.count_if("junk").alias("junk"),
        )
    )
    tree = _build_path_tree(shapes, min_support)
    merged_nodes = materialize(
        _find_mergeable_nodes(tree, max_z).withColumn("merged", F.lit(WILDCARD))
    )
    segment_struct = F.struct("depth", F.coalesce("merged", "segment").alias("segment"))
    shape_templates = materialize(
        join_lookup(
            tree, merged_nodes, ["host", "node"], "left", spread_by=["shape_id"]
        )
        .groupBy(*_SHAPE, "labelled", "junk")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(segment_struct))["segment"], "/"
            ).alias("template")
        )
    )
    release(shapes, tree, merged_nodes)

    def smooth_rate(
        junk_count: Column, label_count: Column, prior: Column | float
    ) -> Column:
        return (junk_count + prior_weight * prior) / (label_count + prior_weight)

    junk_count = F.sum("junk")
    label_count = F.sum("labelled")
    (global_rate,) = shape_templates.agg(
        F.zeroifnull(smooth_rate(junk_count, label_count, 0.0))
    ).first()
    host_counts = shape_templates.groupBy("host").agg(
        junk_count.alias("host_junk"), label_count.alias("host_labelled")
    )
    host_prior = smooth_rate(
        F.max("host_junk") - junk_count,
        F.max("host_labelled") - label_count,
        global_rate,
    )
    template_rates = materialize(
        join_lookup(shape_templates, host_counts, ["host"], spread_by=["shape_id"])
        .groupBy("host", "template")
        .agg(smooth_rate(junk_count, label_count, host_prior).alias("junk_share"))
    )
    scored = join_lookup(
        shape_templates, template_rates, ["host", "template"], spread_by=["shape_id"]
    )
    return materialize(scored.select(*_SHAPE, "template", "junk_share"))


def filter_urls(
    pages: DataFrame,
    templates: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_junk_share: float = 0.6,
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `junk_share`.

    The longest matching rule applies, with ties going to the first listed. If no rule matches, a
    page is blocked when its template from `learn_templates` exceeds `max_junk_share`.

    URLs that are null or lack `://` are evaluated with an empty host and path. Unseen path shapes
    are allowed by default. Every input row produces a result, regardless of its ID. Long URLs are
    not truncated, extra columns are ignored, and empty input produces empty output.
    """
    null_decision = F.lit(None).cast("struct<rule:string,verdict:string>")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    decision = F.coalesce(*[rule.decision() for rule in sorted_rules], null_decision)
    template_verdict = F.when(F.col("junk_share") > max_junk_share, "block").otherwise(
        "allow"
    )
    parsed = _parse_urls(pages, "page_id")
    return join_lookup(
        parsed, templates, _SHAPE, "left", spread_by=["page_id", "path"]
    ).select(
        "page_id",
        "host",
        "path",
        decision["rule"].alias("rule"),
        F.coalesce(decision["verdict"], template_verdict).alias("verdict"),
        "template",
        "junk_share",
    )
