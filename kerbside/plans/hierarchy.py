"""Jobs for the class hierarchy and the hierarchical classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.boxes import Box
from kerbside.operators import hierarchy
from kerbside.operators.classification import get_model_scores
from kerbside.operators.decoding import grid_box, to_image_box
from kerbside.operators.hierarchy import parse_tree
from kerbside.operators.labelling import MAX_IOU, MIN_SCORE
from kerbside.operators.scoring import OBJECT_CLASSES
from kerbside.operators.suppression import suppress_objects
from kerbside.sources.lists import parse_anchors, parse_numbers, read_list, read_lists
from kerbside.sources.tables import read_images, read_table


def _read_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_model_scores(read_table(spark, data_dir, "image_scores"), "tree")


def class_tree_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the class hierarchy with its sibling groups, leaves and ancestors, and count the images under each node."""
    tree_lines, leaves = read_lists(spark, data_dir, "tree", "leaves")
    return hierarchy.describe_tree(
        parse_tree(tree_lines), leaves, read_images(spark, data_dir, "kinds")
    )


def tree_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the hierarchical model's conditional probabilities to absolute ones, and map nodes to flat classes."""
    tree_lines, remap = read_lists(spark, data_dir, "tree", "remap")
    return hierarchy.compute_absolute_probabilities(
        _read_tree_scores(spark, data_dir), parse_tree(tree_lines), parse_numbers(remap)
    )


def tree_descent(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Predict each image's most specific class whose probability exceeds `min_probability`."""
    return hierarchy.predict_top_down(
        _read_tree_scores(spark, data_dir),
        parse_tree(read_list(spark, data_dir, "tree")),
        min_probability,
    )


def tree_detections(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Apply non-maximum suppression and label each box with the most specific class above `min_probability`.

    Detector classes map round-robin to the nodes in the `remap` list. Boxes with no root above the threshold are dropped.
    """
    anchors, tree_lines, remap = read_lists(spark, data_dir, "anchors", "tree", "remap")
    tree = parse_tree(tree_lines)
    nodes = parse_numbers(remap)
    cells = read_table(spark, data_dir, "image_cells").filter("model_name = 'anchor'")
    cells_with_size = cells.join(
        read_table(spark, data_dir, "images").select("image_id", "width", "height"),
        "image_id",
    )
    detections = suppress_objects(
        cells_with_size,
        to_image_box(grid_box(parse_anchors(anchors))),
        MIN_SCORE,
        MAX_IOU,
    )
    class_nodes = [nodes[y_class % len(nodes)] for y_class in range(OBJECT_CLASSES)]
    scored_detections = detections.withColumn(
        "scores", hierarchy.node_probabilities(F.col("class_probs"), tree, class_nodes)
    )
    predictions = hierarchy.predict_top_down(
        scored_detections, tree, min_probability, "cell", "score", *Box._fields
    ).filter("depth > 0")
    return predictions.select(
        "image_id", "cell", "node", "node_name", "depth", "score", *Box._fields
    )


def tree_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate path labels to all ancestors, and compute the model's squared error over their sibling groups."""
    tree = parse_tree(read_list(spark, data_dir, "tree"))
    return hierarchy.build_hierarchical_targets(
        read_images(spark, data_dir, "kinds"), _read_tree_scores(spark, data_dir), tree
    )
