"""Small synthetic test tables covering edge cases: ties, boundary values, nulls, duplicates and malformed text."""

import math
import random
import shutil
from collections.abc import Iterator
from datetime import timedelta
from pathlib import Path

import numpy as np

from tests.support import BASE_TIMESTAMP, box, read_model_list, video, write_tables

UNKNOWN_VIDEO, UNKNOWN_IMAGE = 99, 7777

METADATA_SAMPLES = [
    '[{"a": 1.50, "b": -0, "a": 1E+5, "n": null, "t": true}, {}, {"": "", "null": "null"}]',
    r'[ {"k\"ey" : "line\nbreak ä🚗 \\", "looks": "{\"nested\": [1]}", "é": " x : y "} ]'
    + "\r\n",
    '[{"long": "' + "ab\\t" * 20_000 + '"}' + ', {"x": 1}' * 3000 + "]",
    None,
    "",
    "[]",
    " [ {}, { } ] ",
    "null",
    "[1]",
    "[null]",
    '{"a": 1}',
    '[{"a": [1]}]',
    '[{"a": {}}]',
    '[{"a": 1}] x',
    '[{"a": 01}]',
    '[{"a": 1,}]',
    '[{"a": 1},]',
    "[{'a': 1}]",
    '[{"a": NaN}]',
    '[{"a": "tab\there"}]',
    '[{"a": "\\x"}]',
]


def _generate_videos() -> Iterator[dict]:
    yield video(1, camera="north", frame_count=4200)
    yield video(2, camera="north", width=640, height=800, fps=90.0, frame_count=0)
    yield video(3, camera=None, fps=29.97, frame_count=33)
    yield video(
        4,
        camera="unknown",
        width=79,
        height=100,
        fps=3.0,
        frame_count=5,
        video_name="Straße 4+%",
    )
    yield video(5, camera="North ", width=160, height=120, fps=60.0, frame_count=-1)
    for i, text in enumerate(METADATA_SAMPLES):
        yield video(10 + i, meta_json=text, frame_count=i * 7 + 1)


def generate_traffic(
    rng: random.Random, video_id: int, first_frame: int, n_frames: int, n_cars: int
) -> list[dict]:
    """Generate noisy boxes for cars that move, turn and shrink, with missed, duplicate, split and false detections."""
    boxes_by_frame = {frame: [] for frame in range(first_frame, first_frame + n_frames)}
    for car_id in range(1, n_cars + 1):
        start, x, y = rng.randrange(n_frames), rng.uniform(0, 800), rng.uniform(0, 500)
        w, h, y_class = (
            rng.uniform(40, 160),
            rng.uniform(38, 110),
            rng.choice([2, 2, 2, 5, 7, 28, 0]),
        )
        heading = rng.uniform(0, 6.3)
        speed = rng.choice([0, 2, 5, 9, 14])
        turn_rate = rng.choice([0, 0, 0.04, -0.04, 0.1])
        scale_factor = rng.choice([1, 1, 0.96, 1.01])
        for frame in range(
            first_frame + start,
            first_frame + min(start + rng.randrange(1, 70), n_frames),
        ):
            heading, w, h = heading + turn_rate, w * scale_factor, h * scale_factor
            x, y = x + speed * math.cos(heading), y + speed * math.sin(heading)
            left, top, width, height = (
                int(value) + rng.randint(-2, 2) for value in (x, y, w, h)
            )
            split_boxes = [
                (left, top, width * 6 // 10, height),
                (left + width * 4 // 10, top, width * 6 // 10, height),
            ]
            full_box = [(left, top, width, height)]
            for bbox in rng.choices(
                [full_box, [], full_box * 2, split_boxes], [80, 12, 3, 5]
            )[0]:
                attrs = {
                    "confidence": rng.choice([60, 61, 90, 100]),
                    "is_moving": rng.choice([1, 1, 1, 1, 0, None]),
                }
                boxes_by_frame[frame].append(
                    (bbox, {"car_id": car_id * 2, "y_class": y_class, **attrs})
                )
    degenerate_boxes = [(5, 5, 0, 0), (5, 5, 0, 50), (90, 90, -30, -30)]
    oversized_boxes = [(0, 0, 500, 100), (0, 0, 400, 359), (0, 0, 90_000, 9000)]
    false_positives = [
        *degenerate_boxes,
        *oversized_boxes,
        (300, 300, 40, 41),
        (300, 300, 41, 41),
    ]
    for frame in rng.sample(list(boxes_by_frame), n_frames // 5):
        boxes_by_frame[frame].append(
            (rng.choice(false_positives), {"y_class": rng.choice([2, 28])})
        )
    return [
        box(video_id, frame, 2 * i + 1, *bbox, **attrs)
        for frame, boxes in boxes_by_frame.items()
        for i, (bbox, attrs) in enumerate(rng.sample(boxes, len(boxes)))
    ]


def _generate_boxes(rng: random.Random) -> list[dict]:
    segments = [
        (1, 1, 60, 8),
        (1, 4020, 150, 40),
        (2, 1, 100, 20),
        (3, 1, 300, 6),
        (4, 1, 60, 8),
    ]
    segments.append((UNKNOWN_VIDEO, 1, 40, 4))
    rows = [row for segment in segments for row in generate_traffic(rng, *segment)]
    image_boxes = [(-5, -5, 90, 80), (60, 40, 200, 200), (10, 90, 3, 3)]
    image_boxes += [(500, 500, 20, 20), (-50, -50, 20, 20), (9, 9, -4, 9)]
    for frame in range(1, 6):
        rows += [
            box(5, frame, obj_id, *bbox, car_id=obj_id)
            for obj_id, bbox in enumerate(image_boxes[: frame + 2], 1)
        ]
    return rows


def _generate_track_log(rng: random.Random) -> Iterator[dict]:
    columns = [
        "is_moving",
        "car_id",
        "y_class",
        "confidence",
        "x_min",
        "y_min",
        "x_max",
        "y_max",
        "dx",
        "dy",
    ]
    for row in _generate_boxes(rng):
        overrides = [
            {},
            {"car_id": 0},
            {"car_id": -1, "is_moving": -1},
            {rng.choice(columns): None},
            {"dx": -123456},
        ]
        yield row | rng.choices(overrides, [85, 4, 4, 6, 1])[0]
    yield {"video_id": 10, "frame": 3, "obj_id": 1}
    yield box(11, 9, 1, 5, 5, car_id=1)


def _generate_frame_images(rng: random.Random) -> Iterator[dict]:
    np_rng = np.random.default_rng(rng.randrange(1000))
    for frame in range(1, 7):
        background_pixels = np_rng.integers(90, 115, (120, 160, 3), dtype=np.uint8)
        pixels = np_rng.integers(
            *((0, 256), (200, 230), (20, 50))[frame % 3], (120, 160, 3), dtype=np.uint8
        )
        if frame == 4:
            background_pixels[:, ::3] = 255
            pixels = np.where(background_pixels == 255, 0, 255).astype(np.uint8)
        motion = np_rng.choice(
            np.array([0, 0, 0, 0, 0, 0, 127, 255], np.uint8), (120, 160)
        )
        background = None if frame == 2 else background_pixels.tobytes()
        buffers = {
            "pixels": pixels.tobytes(),
            "background": background,
            "motion": motion.tobytes(),
        }
        yield {"video_id": 5, "frame": frame, "width": 160, "height": 120, **buffers}


def _generate_scores(
    rng: random.Random, count: int, levels=(0.0, 0.0, 0.01, 0.125, 0.5, 0.75, 1.0)
) -> list[float]:
    return [rng.choice(levels) for _ in range(count)]


def _generate_cells(rng: random.Random, n_cells: int = 845) -> Iterator[dict]:
    """Generate detector cells clustered around a few grid positions, with frequently tied scores."""
    centers = [rng.randrange(14, 155) for _ in range(3)]
    for cell in {
        (169 * rng.randrange(5) + rng.choice(centers) + rng.choice([0, 0, 1, 13]))
        % n_cells
        for _ in range(25)
    }:
        probabilities = [0.0] * 32
        for y_class in rng.sample([0, 2, 5, 31], rng.randint(1, 3)):
            probabilities[y_class] = rng.choice([0.002, 0.01, 0.5, 0.5, 1.0])
        size = 1 - 0.5 * (cell // 169)
        sizes = {
            name: size + rng.choice([-0.3, 0.0, 0.0, 0.2, 1.3]) for name in ("tw", "th")
        }
        objectness = rng.choice([0.0, 0.001, 0.24, 0.5, 0.5, 0.9, 1.0])
        offsets = {"tx": rng.random(), "ty": rng.random()}
        yield {
            "cell": cell,
            **offsets,
            **sizes,
            "objectness": objectness,
            "class_probs": probabilities,
        }


def _generate_worker_logs(rng: random.Random) -> Iterator[dict]:
    malformed_lines = [None, "", " \t", "oops", "1 2 3", "1 2 3 4 5 6 7"]
    malformed_lines += ["1234567890 1", "1.0 1", "+1 1", "٣ 1", "7 -1", "0 0", "-2 0"]
    logs = {
        (6, 0): ["no header here", "2 1 1 5 5 90"],
        (3, 1): ["2 1 1 5 5 90", "2 0", "2 1", "2 1 1 9 9 9"],
        (10, 0): [" "],
    }
    for video_id, first_frame in ((1, 4050), (2, 1), (UNKNOWN_VIDEO, 3)):
        rows = generate_traffic(rng, video_id, first_frame, 120, 25)
        for frame in [
            *range(first_frame, first_frame + 120),
            *rng.sample(range(first_frame, first_frame + 120), 9),
        ]:
            boxes = [
                row for row in rows if row["frame"] == frame and rng.random() < 0.98
            ]
            fields = ("y_class", "x_min", "y_min", "x_max", "y_max", "confidence")
            lines = [
                f"{frame:5d}\t{len(boxes)}\r",
                *(" ".join(str(row[name]) for name in fields) for row in boxes),
            ]
            if rng.random() < 0.1:
                lines.insert(rng.randint(0, len(lines)), rng.choice(malformed_lines))
            logs.setdefault((video_id, rng.randrange(3)), []).extend(
                line for line in lines if rng.random() < 0.99
            )
    for (video_id, worker), lines in logs.items():
        for i, line in enumerate(lines):
            yield {
                "video_id": video_id,
                "worker": worker,
                "line_no": 1 + i * (1 + 700 * worker),
                "line_text": line,
            }


def _generate_xml(rng: random.Random) -> str | None:
    def build_object(
        name: str = "car", difficult: str = "0", xmin: str = "10.5", extra: str = ""
    ) -> str:
        corners = f"<xmin>{xmin}</xmin><ymin>20</ymin><xmax>{rng.randint(30, 99)}</xmax><ymax>4e1</ymax>"
        children = f"<name>{name}</name><difficult>{difficult}</difficult><bndbox>{corners}</bndbox>"
        return f"<object>{extra}{children}</object>"

    part = "<part><name>bus</name><bndbox><xmin>1</xmin></bndbox></part>"
    valid = [build_object(), build_object("bus", "2"), build_object(difficult="1")]
    valid += [
        build_object("Car"),
        build_object("car "),
        build_object("a &amp; b"),
        build_object(extra=part),
    ]
    valid += [
        build_object("<![CDATA[truck]]>"),
        f"<group>{build_object()}</group>",
        "<!-- <name>hidden\r\n -->",
    ]
    invalid = [
        build_object(difficult="no"),
        build_object(xmin="left"),
        build_object(xmin=""),
        f"<object>{part}</object>",
        "<object>",
    ]
    objects = "\n".join(
        rng.choices(valid, k=rng.randrange(6))
        + rng.choices(invalid, k=rng.random() < 0.2)
    )
    width = rng.choices(["200", "0", "-5", "2.5"], [20, 1, 1, 1])[0]
    size = f"<size><width>{width}</width><height>100</height></size>"
    body = f'<?xml version="1.0"?>\n<annotation>{size}{objects}</annotation>'
    return rng.choices([body, body + "junk", "<name>cut", "", None], [20, 1, 1, 1, 1])[
        0
    ]


def _generate_text(
    rng: random.Random, valid: list[str], invalid: list[str], line_limit: int = 8
) -> str | None:
    lines = [
        rng.choice(rng.choices([valid, ["", " \t"], invalid], [30, 3, 2])[0])
        for _ in range(rng.randrange(line_limit))
    ]
    newline = rng.choice(["\n", "\r\n"])
    return (
        None if rng.random() < 0.07 else newline.join(lines) + rng.choice(["", newline])
    )


def _generate_image_files(
    rng: random.Random, index: int, class_names: list[str]
) -> Iterator[tuple[str, str, dict[str, str | None]]]:
    """Yield a (task, image path, sidecar files) tuple for each task."""
    labels = [
        f"{rng.randint(-1, 33)} {rng.random():.4f}\t{rng.random():.4f} {rng.random() / 2:.3f} 2e-1"
        for _ in range(40)
    ]
    labels += [
        "2 0 0 0.1 0.1",
        " 5 1.0 -0.2 0.005 0.001 ",
        "7 0.5 0.5 0 -0.1",
        "2 0 0.5 0.0009 0.3",
    ]
    label_text = _generate_text(
        rng, labels, ["1 2 3", "x 1 1 1 1", "1.0 1 1 1 1", "1 .5 1 1 1"], 50
    )
    layouts = [
        ("images", ".jpg", "labels"),
        ("JPEGImages/raw/raw", ".JPEG", "labels/labels/raw"),
    ]
    folder, extension, label_folder = rng.choice(layouts)
    stem = rng.choice(
        [f"a.b_00{index}x", f"straße {index}", f"n_{index}_", f"{index}_{'9' * 18}"]
    )
    yield "boxes", f"/s/{folder}/{stem}{extension}", {
        f"/s/{label_folder}/{stem}.txt": label_text
    }
    yield "xml", f"/s/JPEGImages/v.{index}.jpg", {
        f"/s/Annotations/v.{index}.xml": _generate_xml(rng)
    }

    masks = [
        f"{rng.choice([0, 1, 2, 31])} {','.join(str(rng.choice([0, 3, 40, 700])) for _ in range(n_runs))}"
        for n_runs in range(1, 12)
    ]
    mask_text = _generate_text(
        rng,
        [*masks, "4\t999999999,999999999,999999999"],
        ["32 1,2", "3", "3 1,,2", "3 1,-2", "3 1, 2"],
    )
    yield "masks", f"/m/images/{index}.JPG", {f"/m/mask/{index}.txt": mask_text}

    values = ("-0.3", "0.2", "0.5", "5e-1", "0.9")
    overlaps = [
        f"{y_class} {value}" for y_class in (-1, 0, 7, 19, 20) for value in values
    ]
    overlap_text = _generate_text(rng, overlaps, ["7", "7 1 1", "7.0 1"], 14)
    yield "pairs", f"/p/imgs/{index}.jpg", {f"/p/labels/{index}.txt": overlap_text}
    tag_paths = (f"/t/{folder}/{index}.txt" for folder in ("labels", "labels2"))
    tags = {
        path: _generate_text(rng, ["0 39", "40", "-1 7 7"], ["3x 4"])
        for path in tag_paths
    }
    yield "tags", f"/t/imgs/{index}_iconl.jpeg", tags
    target_text = _generate_text(rng, ["0.5", " -2e0 x", "1x"], ["x 1"], 3)
    yield "targets", f"/r/images/{index}.png", {f"/r/targets/{index}.txt": target_text}
    path_parts = rng.choices(
        [*class_names, "VAN", "family", "heavy"], k=rng.choice([0, 1, 1, 1, 2])
    )
    yield "kinds", f"/k/{'/'.join(path_parts)}/{index}.JPEG", {}
    yield "codes", f"/c/{index}/{rng.choice(['', 'ab', 'AB', 'ä1', 'a.b', '0123456789abc'])}.png", {}


def _generate_image_scores(
    rng: random.Random, image: dict, partner_ids: list[int | None]
) -> Iterator[dict]:
    def generate_one_hot_code() -> list[float]:
        alphabet = "0123456789abcdefghijklmnopqrstuvwxyz."
        code = rng.choice(["", "a", "ab", "0123456789", "?"]).ljust(10, ".")
        return [float(symbol == char) for char in code for symbol in alphabet]

    outputs = {
        "kinds": [
            *(("flat_a", pass_no, _generate_scores(rng, 24)) for pass_no in range(10)),
            ("flat_b", 0, _generate_scores(rng, 24)),
            ("tree", 0, _generate_scores(rng, 37)),
        ],
        "codes": [("reader", 0, generate_one_hot_code())],
        "targets": [("regressor", 0, [rng.choice([-1.0, 0.25, 3.5])])],
        "pairs": [
            ("judge", pass_no, _generate_scores(rng, 40)) for pass_no in (0, 2, 7)
        ],
        "tags": [("flat_a", 0, [0.0] * 24)],
    }
    for model, pass_no, scores in outputs.get(image["task"], []):
        partner_id = (
            rng.choice([*partner_ids, image["image_id"]]) if model == "judge" else None
        )
        row = {
            "image_id": image["image_id"],
            "model_name": model,
            "pass_no": pass_no,
            "partner_id": partner_id,
        }
        yield from rng.choices([[row | {"scores": scores}], [row], []], [18, 1, 1])[0]


def _generate_standalone_files(rng: random.Random) -> Iterator[dict]:
    track_lines = [
        "    1,     1,    -1,    -1,  2, 87,  929,   86, 1099,  190,    0,    0",
        "7,2,1,0,2,9,1,1,2,2,\t-3 ,-0\r",
    ]
    line_samples = {
        "/videos/v {}/out.log": (
            track_lines,
            ["1,2,3", track_lines[0] + ",", track_lines[0].replace("87", "8.7")],
        ),
        "/videos/deep/er{}/out.log": (track_lines, [""]),
        "/d/{}.csv": (
            [
                "3,1.5,-2",
                "-0.9, 1e-3",
                "9.9,,x,4,5",
                "10,1 ,2",
                "-1",
                '"1,2",3',
                ",",
                "nan,inf,1.",
            ],
            [";"],
        ),
        "/d/{}.notes": (
            [
                'a,"b, c",',
                '"open, on',
                ' é\t, "x ""y"", z" ,""',
                ",",
                'q"r,s"t,u' * 3000,
                "a\rb",
            ],
            ["'a,b'"],
        ),
        "/d/{}.tok": (["0 199", "200 -1", "7"], ["3 x 4", "1234567890"]),
    }
    for i in range(8):
        for path, lines in line_samples.items():
            yield {
                "file_path": path.format(i),
                "body": _generate_text(rng, *lines, 4 * i + 2),
            }
    for name, length in (
        ("Z", 3073 * 2),
        ("a", 3072),
        ("b", 0),
        ("é", 3073 * 3 + 5),
        ("a.b", 3073),
    ):
        yield {
            "file_path": f"/d/{name}.bin",
            "payload": bytes(rng.choice([0, 9, 10, 128, 255]) for _ in range(length)),
        }
    yield {"file_path": "/d/unreadable.bin"}


def _generate_image_tables(
    rng: random.Random, class_names: list[str]
) -> dict[str, list[dict]]:
    images = []
    files = list(_generate_standalone_files(rng))
    for index in range(40):
        for task, path, sidecars in _generate_image_files(rng, index, class_names):
            files += [
                {"file_path": name, "body": body}
                for name, body in sidecars.items()
                if rng.random() < 0.9
            ]
            for _ in range(rng.choices([1, 2], [9, 1])[0]):
                width, height = rng.choice([(50, 37), (30, 64), (41, 41)])
                dataset_split = {
                    "edition": rng.choice([999, 2024]),
                    "image_set": rng.choice(
                        ["train", "val", "test", "Test", "none", None]
                    ),
                }
                image_id = len(images) ** 6 - 5
                size = {"width": width, "height": height}
                images.append(
                    {
                        "image_id": image_id,
                        "image_path": path,
                        "task": task,
                        **size,
                        **dataset_split,
                    }
                )
    tasks = ("kinds", "pairs", "boxes", "codes")
    unknown_images = [
        {"image_id": UNKNOWN_IMAGE + i, "task": task} for i, task in enumerate(tasks)
    ]
    partner_ids = [image["image_id"] for image in images if image["task"] == "pairs"][
        ::2
    ]
    partner_ids += [None, UNKNOWN_IMAGE, images[0]["image_id"]]
    cells = [
        {"image_id": image["image_id"], "model_name": model, **cell}
        for image in images[8:] + unknown_images
        for model, n_cells in (("anchor", 845), ("direct", 98))
        if image["task"] == "boxes"
        for cell in _generate_cells(rng, n_cells)
    ]
    scores = [
        row
        for image in images + unknown_images
        for row in _generate_image_scores(rng, image, partner_ids)
    ]
    return {
        "images": images,
        "raw_files": files,
        "image_cells": shuffle_with_duplicates(rng, cells),
        "image_scores": shuffle_with_duplicates(rng, scores),
    }


def _generate_shared_tables(rng: random.Random) -> dict[str, list[dict]]:
    values = [1.5, -2.0, 0.0, 1e9, math.nan, math.inf, None]
    timestamps = [
        None,
        *(BASE_TIMESTAMP + timedelta(seconds=second) for second in range(9)),
    ]
    events = [
        {
            "event_id": rng.randrange(9),
            "ts": rng.choice(timestamps),
            "user_id": rng.choice([1, 2, None]),
            "value": rng.choice(values),
        }
        for _ in range(400)
    ]
    texts = [
        None,
        "",
        "a",
        "ä",
        "ab",
        "ab",
        " a\tb\r\nc ",
        "🚗 " * 50,
        "".join(rng.choices("abcdefgh", k=900)),
    ]
    vectors = [
        None,
        [],
        [2.0],
        [0.1] * 64,
        [0.0, 1e-12],
        [1.0] * 63 + [None],
        [math.nan] * 64,
        [math.inf, 1.0],
    ]
    vectors += [[rng.gauss(0, 1) for _ in range(64)] for _ in range(12)]
    return {
        "events": shuffle_with_duplicates(rng, events),
        "documents": [{"doc_id": i, "text": text} for i, text in enumerate(texts)],
        "embeddings": [
            {"vec_id": i, "embedding": vector, "label": rng.choice([0, 1, i, None])}
            for i, vector in enumerate(vectors)
        ],
    }


def shuffle_with_duplicates(rng: random.Random, rows) -> list[dict]:
    """Return the rows in random order, with 10% of them duplicated."""
    rows = list(rows)
    rows += rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def write_edge_case_tables(folder: Path, sample_dir: str, seed: int = 1) -> None:
    """Write all input tables to `folder`, copying the model lists from `sample_dir`."""
    rng = random.Random(seed)
    frames = [
        (video_id, frame)
        for video_id in (1, 2, 3, UNKNOWN_VIDEO)
        for frame in rng.sample(range(1, 40), 8)
    ]
    scored_frames = [
        (1, frame) for frame in (*range(4000, 4099), 9000, 13000, 13001, 20000)
    ] + frames
    levels = (0.0, 0.0, 0.01, 0.011, 0.7, 1.0)
    tables_allowing_duplicates = {
        "detections": _generate_boxes(rng),
        "track_log": _generate_track_log(rng),
        "worker_logs": _generate_worker_logs(rng),
        "frame_cells": (
            {"video_id": v, "frame": f, **cell}
            for v, f in frames
            for cell in _generate_cells(rng)
        ),
        "frame_scores": (
            {
                "video_id": video_id,
                "frame": frame,
                "scores": _generate_scores(rng, 8, levels) if frame % 11 else None,
            }
            for video_id, frame in scored_frames
        ),
    }
    write_tables(
        folder,
        videos=_generate_videos(),
        frame_images=_generate_frame_images(rng),
        **{
            name: shuffle_with_duplicates(rng, rows)
            for name, rows in tables_allowing_duplicates.items()
        },
        **_generate_image_tables(rng, read_model_list(sample_dir, "kinds")),
        **_generate_shared_tables(rng),
    )
    shutil.copyfile(
        Path(sample_dir) / "model_lists.parquet", folder / "model_lists.parquet"
    )
