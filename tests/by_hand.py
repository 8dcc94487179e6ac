"""Loop-based reference implementations of the order-dependent logic, used to validate the Spark jobs."""

import math
from collections import Counter
from types import SimpleNamespace

from tests.support import grouped


def iou(a: tuple, b: tuple) -> float:
    """Return the intersection over union of two boxes given as (centre x, centre y, width, height)."""
    width, height = (
        min(a[axis] + a[axis + 2] / 2, b[axis] + b[axis + 2] / 2)
        - max(a[axis] - a[axis + 2] / 2, b[axis] - b[axis + 2] / 2)
        for axis in (0, 1)
    )
    return (
        width * height / (a[2] * a[3] + b[2] * b[3] - width * height)
        if width > 0 and height > 0
        else 0.0
    )


def shifted_box(row: SimpleNamespace, dx: int = 0, dy: int = 0) -> tuple:
    """Return the row's box shifted by (dx, dy), using its top-left corner as the centre, as the tracker does."""
    return row.x_min + dx, row.y_min + dy, row.x_max - row.x_min, row.y_max - row.y_min


def track(detections: list[SimpleNamespace], fps: dict[int, float]) -> list[tuple]:
    """Compute the expected `track_vehicles` rows from the output of `detection_cleaning`."""
    result = []
    for video_id, rows in grouped(
        (row for row in detections if row.is_vehicle), "video_id"
    ).items():
        max_gap, min_hits = math.floor(0.15 * fps[video_id]), min(
            max(math.floor(0.1001 * fps[video_id]), 5), 8
        )
        tracks, n_cars = [], 0
        for row in sorted(rows, key=lambda row: (row.frame, row.obj_id)):
            detected_box = shifted_box(row)
            candidates = [
                (iou(detected_box, shifted_box(t.last, t.vx, t.vy)), -track_index)
                for track_index, t in enumerate(tracks)
                if 0 <= row.frame - t.last.frame - 1 <= max_gap
            ]
            car_id = -1
            if candidates and max(candidates)[0] > 0.4125:
                t = tracks[-max(candidates)[1]]
                t.vx = math.trunc(
                    0.75 * t.vx
                    + 0.25 * (row.x_min + row.x_max - t.last.x_min - t.last.x_max) / 2
                )
                t.vy = math.trunc(
                    0.75 * t.vy
                    + 0.25 * (row.y_min + row.y_max - t.last.y_min - t.last.y_max) / 2
                )
                t.last, t.boxes = row, t.boxes + 1
                if t.boxes == min_hits + 1:
                    t.car_id = n_cars = n_cars + 1
                car_id = t.car_id
            elif row.opens_track:
                tracks.append(SimpleNamespace(last=row, vx=0, vy=0, boxes=1, car_id=0))
                car_id = 0
            result.append(
                (
                    video_id,
                    row.frame,
                    row.obj_id,
                    car_id,
                    row.x_min,
                    row.y_min,
                    row.x_max,
                    row.y_max,
                )
            )
    return result


def count_turns(tracked_rows: list[tuple]) -> Counter:
    """Count the cars per (video, direction) in the output of `track`."""
    paths = {}
    for video_id, _, _, car_id, x_min, y_min, x_max, y_max in sorted(tracked_rows):
        centre = complex((x_min + x_max) // 2, (y_min + y_max) // 2)
        path = paths.setdefault((video_id, car_id), [])
        if car_id > 0 and (not path or round(abs(centre - path[-1]) ** 2) > 500):
            path.append(centre)
    counts = Counter()
    for (video_id, _), path in paths.items():
        if len(path) > 2:
            turn = (path[-1] - path[-2]) / (path[1] - path[0])
            cosine = turn.real / abs(turn)
            turn_side = "right" if turn.imag > 0 else "left"
            counts[
                video_id,
                (
                    "straight"
                    if cosine > 0.707
                    else "U turn" if cosine < -0.707 else turn_side
                ),
            ] += 1
    return counts


def decode_grid_box(cell: SimpleNamespace, anchors: list[str]) -> tuple:
    width, height = map(float, anchors[cell.cell // 169].split())
    col, row = cell.cell % 13, cell.cell % 169 // 13
    return (
        col + cell.tx,
        row + cell.ty,
        math.exp(cell.tw) * width,
        math.exp(cell.th) * height,
    )


def grid_to_image_box(grid_box: tuple, width: int, height: int) -> tuple:
    scaled_w, scaled_h = (side * 416 // max(width, height) for side in (width, height))
    x, y, w, h = (value * 32 for value in grid_box)
    return (
        (x - (416 - scaled_w) / 2) / scaled_w,
        (y - (416 - scaled_h) / 2) / scaled_h,
        w / scaled_w,
        h / scaled_h,
    )


def suppress_pairwise(
    boxes: list[tuple], scores: list[list[float]]
) -> list[list[float]]:
    """Return one image's class scores after pairwise non-maximum suppression. Inputs must be in ascending cell order."""
    scores = [[score if score > 0.001 else 0.0 for score in row] for row in scores]
    for i, cell_scores in enumerate(scores):
        for j in range(i + 1, len(boxes)) if any(cell_scores) else ():
            if iou(boxes[i], boxes[j]) > 0.4:
                for y_class, score in enumerate(scores[j]):
                    scores[i if cell_scores[y_class] < score else j][y_class] = 0.0
    return scores


def compute_elo_ratings(games: list[SimpleNamespace]) -> list[tuple]:
    """Compute the expected `elo_ratings` rows."""
    ratings, game_counts = {}, Counter()
    for _, round_games in sorted(grouped(games, "pass_no").items()):
        snapshot = dict(ratings)
        for game in round_games:
            game_counts.update([game.image_id, game.partner_id])
            for class_no in range(20):
                won = game.scores[2 * class_no] > game.scores[2 * class_no + 1]
                sides = (
                    (game.image_id, game.partner_id, won),
                    (game.partner_id, game.image_id, not won),
                )
                for player, opponent, score in sides:
                    rating_diff = snapshot.get(
                        (opponent, class_no), 1500.0
                    ) - snapshot.get((player, class_no), 1500.0)
                    delta = 32 * (score - 1 / (1 + 10 ** (rating_diff / 400)))
                    ratings[player, class_no] = (
                        ratings.get((player, class_no), 1500.0) + delta
                    )
    return [
        (image_id, class_no, rating, game_counts[image_id])
        for (image_id, class_no), rating in ratings.items()
    ]
