"""Brute-force reference implementation of hard-negative mining that ranks all rows for each anchor."""

import math


def hard_negatives(
    rows, is_anchor, n_positives=5, n_negatives=5, low_percent=80, high_percent=100
) -> list[tuple]:
    """Return the sorted triplets, with their ranks and scores, mined from (id, vector, label) rows."""
    valid_rows = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor, (query, label) in (
        (vec_id, row) for vec_id, row in valid_rows.items() if is_anchor(vec_id)
    ):
        scores = {
            vec_id: sum(map(math.prod, zip(query, vector)))
            for vec_id, (vector, _) in valid_rows.items()
            if vec_id != anchor
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        negatives = [vec_id for vec_id in ranked if valid_rows[vec_id][1] != label]
        for positive in [vec_id for vec_id in ranked if valid_rows[vec_id][1] == label][
            :n_positives
        ]:
            low, high = low_percent * scores[positive], high_percent * scores[positive]
            in_window = [
                vec_id for vec_id in negatives if low <= 100 * scores[vec_id] <= high
            ][:n_negatives]
            triplets += [
                (anchor, positive, rank, vec_id, scores[positive], scores[vec_id])
                for rank, vec_id in enumerate(in_window, 1)
            ]
    return sorted(triplets)
