"""Batch inference with an object detector over stored frames."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.functions.vehicles import CAR
from kerbside.operators.decoding import (
    ANCHORS_PER_CELL,
    CELL_PIXELS,
    CELLS_PER_IMAGE,
    GRID_SIDE,
    NETWORK_SIDE,
)
from kerbside.sources.lists import Anchors

OBJECT_CLASSES = 32
CELL_OUTPUTS = ("tx", "ty", "tw", "th", "objectness")
PADDING_GREY = 127

# A detector maps uint8 images of shape (n, 416, 416, 3) to cells of shape (n, 845, 5 + classes). Each cell holds
# the CELL_OUTPUTS values followed by the class probabilities.
Detector = Callable[[np.ndarray], np.ndarray]
DetectorLoader = Callable[[], Detector]


def letterbox(image: np.ndarray) -> np.ndarray:
    """Resize an image to fit the square network input by nearest-neighbour sampling, centred with grey padding."""
    shape = image.shape[:2]
    new_height, new_width = (max(dim * NETWORK_SIDE // max(shape), 1) for dim in shape)
    rows, cols = (
        (2 * np.arange(new_size) + 1) * old_size // (2 * new_size)
        for old_size, new_size in zip(shape, (new_height, new_width))
    )
    top = (NETWORK_SIDE - new_height) // 2
    left = (NETWORK_SIDE - new_width) // 2
    padded = np.full((NETWORK_SIDE, NETWORK_SIDE, 3), PADDING_GREY, dtype=np.uint8)
    padded[top : top + new_height, left : left + new_width] = image.take(
        cols, axis=1
    ).take(rows, axis=0)
    return padded


def score_stills(
    stills: DataFrame,
    load_detector: DetectorLoader,
    min_objectness: float = 0.01,
    batch_size: int = 16,
) -> DataFrame:
    """Run the detector on every still and return the cells whose objectness exceeds `min_objectness`.

    `load_detector` is called once per task, so the model is loaded on the executors. Pixel data is not shuffled.
    """

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector = load_detector()
        for batch in (
            arrow_batch.slice(offset, batch_size)
            for arrow_batch in batches
            for offset in range(0, len(arrow_batch), batch_size)
        ):
            images = [
                letterbox(
                    np.frombuffer(still["pixels"], np.uint8).reshape(
                        still["height"], still["width"], 3
                    )
                )
                for still in batch.to_pylist()
            ]
            outputs = np.asarray(detector(np.stack(images)), dtype=np.float32)
            if outputs.ndim != 3 or outputs.shape[:2] != (len(images), CELLS_PER_IMAGE):
                raise ValueError(
                    f"a detector must return {CELLS_PER_IMAGE} cells per picture, not {outputs.shape}"
                )
            image_indices, cell_indices = np.nonzero(
                outputs[:, :, CELL_OUTPUTS.index("objectness")] > min_objectness
            )
            values, probabilities = np.split(
                outputs[image_indices, cell_indices], [len(CELL_OUTPUTS)], axis=1
            )
            yield pa.record_batch(
                {
                    "video_id": batch["video_id"].take(image_indices),
                    "frame": batch["frame"].take(image_indices),
                    "cell": cell_indices.astype(np.int32),
                    **dict(zip(CELL_OUTPUTS, values.T)),
                    "class_probs": pa.array(
                        list(probabilities), pa.list_(pa.float32())
                    ),
                }
            )

    outputs_ddl = ", ".join(f"{name} float" for name in CELL_OUTPUTS)
    schema = f"video_id bigint, frame bigint, cell int, {outputs_ddl}, class_probs array<float>"
    return stills.select("video_id", "frame", "width", "height", "pixels").mapInArrow(
        score_partition, schema
    )


def colour_detector(anchors: Anchors, min_chroma: int = 40) -> Detector:
    """Build a baseline detector that needs no weights: roads are grey, so coloured pixels are classified as cars.

    A grid cell's objectness is its fraction of coloured pixels, and its box is the bounding box of those pixels.
    """
    anchor_size = np.array(anchors[0])

    def detect(images: np.ndarray) -> np.ndarray:
        red, green, blue = np.moveaxis(images, 3, 0)
        chroma = np.maximum(np.maximum(red, green), blue) - np.minimum(
            np.minimum(red, green), blue
        )
        cell_masks = (
            (chroma > min_chroma)
            .reshape(-1, GRID_SIDE, CELL_PIXELS, GRID_SIDE, CELL_PIXELS)
            .swapaxes(2, 3)
        )
        projections = np.stack([cell_masks.any(axis=3), cell_masks.any(axis=4)], axis=3)
        start = projections.argmax(axis=4)
        stop = CELL_PIXELS - projections[..., ::-1].argmax(axis=4)
        cells = np.zeros(
            (
                len(images),
                ANCHORS_PER_CELL,
                GRID_SIDE,
                GRID_SIDE,
                len(CELL_OUTPUTS) + OBJECT_CLASSES,
            )
        )
        cells[:, 0, ..., 0:2] = (start + stop) / (2 * CELL_PIXELS)
        cells[:, 0, ..., 2:4] = np.log((stop - start) / CELL_PIXELS / anchor_size)
        cells[:, 0, ..., 4] = cell_masks.mean(axis=(3, 4))
        cells[:, 0, ..., len(CELL_OUTPUTS) + CAR] = 1
        return cells.reshape(len(images), CELLS_PER_IMAGE, -1)

    return detect
