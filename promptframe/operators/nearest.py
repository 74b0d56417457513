"""The nearest of many vectors to each of many others, within one task.

Rows are put in order of direction and cut into parts that each lie in a narrow cone.
The angle between a query and a cone limits the scores inside it, so parts that cannot
hold one of the ``k`` best are left out. In the others, single precision finds the best
score of every tile of rows. Only tiles that may hold one of the ``k`` best are looked at
again, and only rows that may be among these are scored in double precision. The results
are those of scoring all pairs in double precision, for a fraction of the time and without
a matrix of all scores. Where vectors point everywhere, no part can be left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

SCORE_DECIMALS = 6
# Rows whose best score stands for all of them at first.
TILE = 32
# Rows and queries whose scores are held at a time, and tiles that are looked at again at a time.
ROWS, QUERIES, TILES = 256, 512, 2048
# Directions by which rows are ordered, and rows that these are fitted to.
CENTRES, SAMPLE = 128, 8192
# More than the error of an angle between vectors in single precision.
ANGLE_ERROR = 1e-3

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    parts = [c.flatten().to_numpy(zero_copy_only=False) for c in vectors.chunks]
    return np.concatenate(parts).reshape(len(vectors), -1)


def first_copies(x: np.ndarray, k: int) -> np.ndarray:
    """Positions of the rows with fewer than ``k`` equal ones before them; no others can be among the ``k`` best."""
    same = pd.Series([row.tobytes() for row in x])
    return np.nonzero(same.groupby(same, sort=False).cumcount().to_numpy() < k)[0]


def first_of_each(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> Hits:
    """The ``k`` highest scores of every query; ties go to the first rows."""
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], row[best], score[best]


def nearest_centre(unit: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centre of the smallest angle with each unit vector, and its cosine."""
    centres = (centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    found = [(s.argmax(axis=1), s.max(axis=1)) for s in (unit[a:a + 8192] @ centres.T for a in range(0, len(unit), 8192))]
    return tuple(map(np.concatenate, zip(*found)))


def by_direction(unit: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows dealt to tiles with others of their direction, -1 where a tile is not full, and the bounds of runs of such tiles."""
    place, near = nearest_centre(unit, centres)
    # The few rows that are far from every centre would widen the cones of all others.
    place[np.arccos(np.minimum(near, 1)) > 1.5 * np.arccos(min(np.median(near), 1)) + ANGLE_ERROR] = len(centres)
    order, held = np.lexsort((-near, place)), np.bincount(place, minlength=len(centres) + 1)
    ends = np.cumsum(-(-held // TILE))
    starts = ends - -(-held // TILE)
    rows = np.full(ends[-1] * TILE, -1)
    rows[np.arange(len(unit)) + np.repeat(starts * TILE - np.cumsum(held) + held, held)] = order
    return rows, np.array([(a, min(a + ROWS // TILE, end)) for start, end in zip(starts, ends) for a in range(start, end, ROWS // TILE)])


def cones(tiles: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The axis of every part, and the widest angle between it and one of the part's rows."""
    axes = np.stack([tiles[a:b].mean(axis=(0, 1), dtype=np.float64) for a, b in parts])
    axes /= np.maximum(np.linalg.norm(axes, axis=1, keepdims=True), 1e-9)
    least = [(tiles[a:b] @ axis).min() for (a, b), axis in zip(parts, axes)]
    return axes, np.arccos(np.clip(least, -1, 1)) + ANGLE_ERROR


def best_rows(x: np.ndarray, q: np.ndarray, k: int) -> Iterator[Hits]:
    """``(query, row, score)``: positions in ``q`` and ``x`` and the rounded cosine of every query's ``k`` best rows."""
    x_norm, q_norm = (np.sqrt(np.einsum("ij,ij->i", m, m, dtype=np.float64)) for m in (x, q))
    kept = np.nonzero(np.isfinite(x_norm) & (x_norm > 0))[0]
    if len(kept) > k * TILE:
        kept = kept[first_copies(x[kept], k)]
    asked = np.nonzero(np.isfinite(q_norm) & (q_norm > 0))[0]
    if not len(kept) or not len(asked):
        return
    unit = (x[kept] / x_norm[kept, None]).astype(np.float32)
    some = unit[np.linspace(0, len(unit) - 1, min(len(unit), SAMPLE)).astype(int)]
    centres = codebook(some, min(CENTRES, 1 + len(unit) // (2 * ROWS)))
    rows, parts = by_direction(unit, centres)
    # A tile that is not full is filled up with copies of its last row.
    unit = unit[rows[np.maximum.accumulate(np.where(rows < 0, 0, np.arange(len(rows))))]].reshape(-1, TILE, unit.shape[1])
    kept = np.where(rows < 0, -1, kept[rows])
    axes, widths = cones(unit, parts)
    full = np.nonzero(parts[:, 1] - parts[:, 0] >= k)[0]
    asked = asked[np.argsort(nearest_centre((q[asked] / q_norm[asked, None]).astype(np.float32), centres)[0], kind="stable")]
    # Twice the largest error of a product in single precision, and that of rounding.
    margin = (x.shape[1] + 4) * 2.0 ** -22 + 10.0 ** -SCORE_DECIMALS
    for start in range(0, len(asked), QUERIES):
        at = asked[start:start + QUERIES]
        near = (q[at] / q_norm[at, None]).astype(np.float32)
        best, least = np.full((len(unit), len(at)), -np.inf, np.float32), np.full(len(at), -np.inf)
        space = np.empty((ROWS, len(at)), np.float32)

        def look(a: int, b: int, whose: np.ndarray) -> None:
            own = unit[a:b].reshape(-1, unit.shape[2])
            if 4 * len(whose) > 3 * len(at):
                np.matmul(own, near.T, out=space[:len(own)]).reshape(b - a, TILE, -1).max(axis=1, out=best[a:b])
            elif len(whose):
                best[a:b, whose] = (own @ near[whose].T).reshape(b - a, TILE, -1).max(axis=1)

        # No row of a part scores more than the edge of its cone that is nearest to the query.
        angles = np.arccos(np.clip(axes @ near.T, -1, 1))
        most = np.cos(np.maximum(angles - widths[:, None], 0))
        if len(full):
            first = full[angles[full].argmin(axis=0)]
            for part in np.unique(first):
                whose = np.nonzero(first == part)[0]
                look(*parts[part], whose)
                least[whose] = np.partition(best[slice(*parts[part])][:, whose], -k, axis=0)[-k] - margin
        wanted = most >= least
        if wanted.mean() > 0.5:
            for a in range(0, len(unit), ROWS // TILE):
                look(a, min(a + ROWS // TILE, len(unit)), np.arange(len(at)))
        else:
            for part in np.nonzero(wanted.any(axis=1))[0]:
                look(*parts[part], np.nonzero(wanted[part])[0])
        # Some k tiles, or groups of tiles, reach this score, so some k rows do.
        groups = best[:len(best) // TILE * TILE].reshape(TILE, -1, len(at)).max(axis=0) if len(best) > 4 * k * TILE else best
        least = np.partition(groups, -k, axis=0)[-k] - margin if len(groups) > k else np.full(len(at), -np.inf)
        tile, query = np.nonzero(best >= least)
        found = []
        for a in range(0, len(tile), TILES):
            own, whose = tile[a:a + TILES], query[a:a + TILES]
            scores = np.matmul(unit[own], near[whose][:, :, None])[:, :, 0]
            pair, place = np.nonzero(scores >= least[whose][:, None])
            row, whom = kept[own[pair] * TILE + place], whose[pair]
            row, whom = row[row >= 0], whom[row >= 0]
            dot = np.einsum("ij,ij->i", x[row], q[at[whom]], dtype=np.float64)
            found.append((whom, row, np.round(dot / x_norm[row] / q_norm[at[whom]], SCORE_DECIMALS)))
            if len(found) > 1 and sum(len(f[0]) for f in found) > 1_000_000:
                found = [first_of_each(*map(np.concatenate, zip(*found)), k)]
        query, row, score = first_of_each(*map(np.concatenate, zip(*found)), k)
        yield at[query], row, score


def codebook(vectors: np.ndarray, entries: int = 256, rounds: int = 6) -> np.ndarray:
    """Up to ``entries`` vectors that the given ones lie close to (k-means from evenly spaced ones)."""
    book = np.unique(vectors, axis=0)
    book = book[np.linspace(0, len(book) - 1, min(entries, len(book))).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ book.T - (book ** 2).sum(axis=1) / 2).argmax(axis=1)
        held = np.bincount(nearest, minlength=len(book))
        sums = np.stack([np.bincount(nearest, column, len(book)) for column in vectors.T], axis=1)
        book = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], book)
    return book


def search(index_keys: list[str], query_key: str, k: int, schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function for two groups that finds the ``k`` best rows of the first for each row of the second."""

    def found(index: pa.Table, queries: pa.Table) -> pa.Table:
        parts = []
        if len(index) and len(queries):
            index = index.sort_by([(c, "ascending") for c in index_keys])
            keys, asking = index.select(index_keys), queries.select([query_key])
            for query, row, score in best_rows(matrix(index["embedding"]), matrix(queries["q_embedding"]), k):
                own = keys.take(pa.array(row))
                parts.append(pa.table([asking.take(pa.array(query))[query_key], *own.columns, pa.array(score)], names=schema.names).cast(schema))
        return pa.concat_tables(parts) if parts else schema.empty_table()

    return found
