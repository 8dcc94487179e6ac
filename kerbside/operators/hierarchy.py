"""Hierarchical classification: the class tree, node probabilities and ground-truth targets.

The tree is part of the model. It is embedded in query plans as a literal, so traversing it needs no join.
"""

import itertools
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.arrays import argmax, bind, typed_literal, masked_squared_error

NO_PARENT = -1


@dataclass
class Node:
    """A class in the tree. `lineage` is the root-to-node path; `group_no` identifies a run of consecutive siblings."""

    node: int
    node_name: str
    parent: int
    group_no: int
    lineage: list[int]
    children: list[int] = field(default_factory=list)


def parse_tree(lines: Sequence[str]) -> list[Node]:
    """Parse `name parent` lines into nodes. Parents must precede their children."""
    nodes: list[Node] = []
    entries = [line.rsplit(maxsplit=1) for line in lines]
    for group_no, (parent, siblings) in enumerate(
        itertools.groupby(entries, key=lambda entry: int(entry[1]))
    ):
        if not NO_PARENT <= parent < len(nodes):
            raise ValueError(
                f"node {len(nodes)} names {parent} as its parent, which is not an earlier node"
            )
        for name, _ in siblings:
            ancestors = [] if parent == NO_PARENT else nodes[parent].lineage
            if ancestors:
                nodes[parent].children.append(len(nodes))
            nodes.append(
                Node(len(nodes), name, parent, group_no, [*ancestors, len(nodes)])
            )
    return nodes


def _tree_literal(tree: Sequence[Node]) -> Column:
    fields = "node: int, node_name: string, parent: int, group_no: int, lineage: array<int>, children: array<int>"
    return typed_literal([asdict(node) for node in tree], f"array<struct<{fields}>>")


def _ground_truth_nodes(tree: Sequence[Node]) -> Column:
    """Return the nodes whose name occurs in `image_path`, along with their ancestors."""
    matched_nodes = F.filter(
        _tree_literal(tree),
        lambda node: F.col("image_path").contains(node["node_name"]),
    )
    return F.array_distinct(F.flatten(matched_nodes["lineage"]))


def describe_tree(
    tree: Sequence[Node], listed_leaves: Sequence[str], images: DataFrame
) -> DataFrame:
    """Return one row per node, with its ancestors (parent first) and the number of images in its subtree."""
    image_counts = (
        images.select(F.explode(_ground_truth_nodes(tree)).alias("node"))
        .groupBy("node")
        .count()
    )
    nodes = images.sparkSession.range(1, numPartitions=1).select(
        F.inline(_tree_literal(tree))
    )
    return nodes.join(image_counts, "node", "left").select(
        "node",
        "node_name",
        "parent",
        "group_no",
        (F.size("children") == 0).alias("is_leaf"),
        F.array_contains(
            typed_literal(list(listed_leaves), "array<string>"), F.col("node_name")
        ).alias("listed_leaf"),
        F.slice(F.reverse("lineage"), 2, F.size("lineage")).alias("ancestors"),
        F.coalesce("count", F.lit(0)).alias("images"),
    )


def compute_absolute_probabilities(
    scored: DataFrame, tree: Sequence[Node], class_nodes: Sequence[int]
) -> DataFrame:
    """Multiply the conditional scores along the root-to-node path, for each image and node.

    `class_nodes` maps each flat class to its node; the `flat_class` column is the inverse mapping.
    """
    product = F.aggregate(
        "lineage", F.lit(1.0), lambda acc, node: acc * F.get("scores", node)
    )
    flat_class = (
        F.nullif(
            F.array_position(
                typed_literal(list(class_nodes), "array<int>"), F.col("node")
            ),
            F.lit(0),
        )
        - 1
    )
    per_node = scored.select("*", F.inline(_tree_literal(tree))).withColumn(
        "probability", product
    )
    return per_node.select(
        "image_id",
        "node",
        "probability",
        F.when(F.size("children") == 0, F.col("probability"))
        .otherwise(0.0)
        .alias("leaf_probability"),
        flat_class.cast("int").alias("flat_class"),
    )


def node_probabilities(
    class_probs: Column, tree: Sequence[Node], class_nodes: Sequence[int]
) -> Column:
    """Sum the class probabilities over each node's subtree."""
    subtree_classes = [
        [
            idx
            for idx, node_id in enumerate(class_nodes)
            if node.node in tree[node_id].lineage
        ]
        for node in tree
    ]
    return F.transform(
        typed_literal(subtree_classes, "array<array<int>>"),
        lambda classes: F.aggregate(
            classes, F.lit(0.0), lambda acc, idx: acc + F.get(class_probs, idx)
        ),
    )


def predict_top_down(
    scored: DataFrame, tree: Sequence[Node], min_probability: float = 0.5, *columns: str
) -> DataFrame:
    """Descend the tree greedily while the path probability exceeds `min_probability`. `columns` are passed through."""
    roots = [node.node for node in tree if node.parent == NO_PARENT]
    children_lookup = typed_literal(
        [roots, *(node.children for node in tree)], "array<array<int>>"
    )

    def make_state(node: Column, probability: Column, depth: Column) -> Column:
        return F.struct(
            node.alias("node"), probability.alias("probability"), depth.alias("depth")
        )

    def step(state: Column, level: Column) -> Column:
        children = F.get(children_lookup, state["node"] + 1)

        def try_descend(child: Column) -> Column:
            probability = state["probability"] * F.get("scores", child)
            return F.when(
                probability > min_probability, make_state(child, probability, level + 1)
            ).otherwise(state)

        best_child = F.get(
            children,
            argmax(F.transform(children, lambda child: F.get("scores", child))),
        )
        return F.when(state["depth"] == level, bind(best_child, try_descend)).otherwise(
            state
        )

    levels = typed_literal(
        list(range(max((len(node.lineage) for node in tree), default=0))), "array<int>"
    )
    initial_state = make_state(F.lit(NO_PARENT), F.lit(1.0), F.lit(0))
    predictions = scored.select(
        "image_id", *columns, F.aggregate(levels, initial_state, step).alias("end")
    )
    node_name = F.get(_tree_literal(tree), "end.node")["node_name"].alias("node_name")
    return predictions.select(
        "image_id", *columns, "end.node", node_name, "end.probability", "end.depth"
    )


def build_hierarchical_targets(
    images: DataFrame, scored: DataFrame, tree: Sequence[Node]
) -> DataFrame:
    """Return each image's targets (1 for true nodes, 0 for their siblings, else null) and the model's squared error."""

    def build_target_vector(true_nodes: Column) -> Column:
        def encode_node(node: Column) -> Column:
            has_true_sibling = F.exists(
                true_nodes,
                lambda node_id: F.get(_tree_literal(tree), node_id)["parent"]
                == node["parent"],
            )
            return F.when(F.array_contains(true_nodes, node["node"]), 1).when(
                has_true_sibling, 0
            )

        return F.transform(_tree_literal(tree), encode_node)

    targets = images.join(scored, "image_id", "left").withColumn(
        "truth_vector", bind(_ground_truth_nodes(tree), build_target_vector)
    )
    error = masked_squared_error(F.col("truth_vector"), F.col("scores"))
    return targets.select("image_id", "truth_vector", error.alias("squared_error"))
