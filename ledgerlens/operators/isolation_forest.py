"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as Spark jobs.

Two layouts:

- ``isolation_forest_by_key``: one forest per series key (such as a reporting entity), fitted
  and scored inside ``groupBy(keys).applyInPandas``. A series is one row per month, so a group
  is bounded by the calendar.
- ``pooled_isolation_forest``: one forest over all rows. Each tree's training sample is the
  ``sample_size`` rows with the smallest seeded hash for that tree. One hash limit, set from the
  number of rows, leaves little more than that many rows for each tree before the shuffle, however
  many partitions there are; trees grow on executors, the fitted forest (at most trees x (2 * sample_size - 1)
  nodes) is broadcast, and every row is scored in one ``mapInPandas`` pass.

All randomness derives from the seed, the tree number and the row key, so results do not depend
on partitioning or input order.

Scoring follows the paper: a row's path length in a tree is its depth plus c(leaf size), where
c(1) = 0, c(2) = 1 and c(m) = 2(ln(m - 1) + Euler's constant) - 2(m - 1)/m; the score is
-2^(-mean path / c(sample size)), so lower is more anomalous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EULER_GAMMA = 0.5772156649


def c_factor(m) -> np.ndarray:
    """Average path length of an unsuccessful search in a binary search tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def fit_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict[str, np.ndarray]:
    """Grow one isolation tree on the rows of x; returns flat node arrays.

    A node splits on a feature chosen uniformly among those that vary in the node, at a cut
    drawn uniformly between that feature's minimum and maximum; rows below the cut go left.
    """
    feature, cut, left, right, size, depth = [], [], [], [], [], []

    def new_node(d: int, n: int) -> int:
        feature.append(-1)
        cut.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(n)
        depth.append(d)
        return len(feature) - 1

    root = new_node(0, len(x))
    stack = [(root, np.arange(len(x)))]
    while stack:
        node, idx = stack.pop()
        d = depth[node]
        if d >= max_depth or len(idx) <= 1:
            continue
        sub = x[idx]
        lo = sub.min(axis=0)
        hi = sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if len(varying) == 0:
            continue
        f = int(varying[rng.integers(len(varying))])
        c = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < c
        li, ri = idx[go_left], idx[~go_left]
        ln, rn = new_node(d + 1, len(li)), new_node(d + 1, len(ri))
        feature[node], cut[node], left[node], right[node] = f, c, ln, rn
        stack.append((rn, ri))
        stack.append((ln, li))
    return {
        "feature": np.array(feature, dtype=np.int64),
        "cut": np.array(cut, dtype=float),
        "left": np.array(left, dtype=np.int64),
        "right": np.array(right, dtype=np.int64),
        "size": np.array(size, dtype=np.int64),
        "depth": np.array(depth, dtype=np.int64),
    }


def path_lengths(x: np.ndarray, tree: dict[str, np.ndarray]) -> np.ndarray:
    """Depth of each row's leaf plus c(leaf size), vectorised over rows."""
    node = np.zeros(len(x), dtype=np.int64)
    active = tree["feature"][node] >= 0
    rows = np.arange(len(x))
    while active.any():
        r = rows[active]
        n = node[r]
        f = tree["feature"][n]
        go_left = x[r, f] < tree["cut"][n]
        node[r] = np.where(go_left, tree["left"][n], tree["right"][n])
        active[r] = tree["feature"][node[r]] >= 0
    return tree["depth"][node] + c_factor(tree["size"][node])


def depth_limit(sample_size: int) -> int:
    return int(math.ceil(math.log2(sample_size))) if sample_size > 1 else 0


def score_rows(x: np.ndarray, trees: Sequence[dict[str, np.ndarray]], sample_size: int) -> np.ndarray:
    """-2^(-mean path length / c(sample size)); lower is more anomalous."""
    if len(x) == 0:
        return np.zeros(0)
    mean_h = np.mean([path_lengths(x, t) for t in trees], axis=0)
    norm = float(c_factor([sample_size])[0])
    if norm == 0.0:
        return np.full(len(x), -0.5)
    return -np.power(2.0, -mean_h / norm)


def flag_frame(scores: np.ndarray, contamination: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """anomaly_raw = score - linearly interpolated percentile; -1/'ANOMALY' below zero."""
    threshold = float(np.percentile(scores, 100.0 * contamination)) if len(scores) else 0.0
    raw = scores - threshold
    flag = raw < 0
    return raw, np.where(flag, -1, 1), np.where(flag, "ANOMALY", "NORMAL")


def grow_forest(x: np.ndarray, samples: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict[str, np.ndarray]:
    """Grow one isolation tree per row of ``samples`` (indices into x), all trees level by level.

    Every level is a handful of vectorised steps over all open nodes of all trees: per-node
    feature minima and maxima (``reduceat`` over instances sorted by node), a uniform pick among
    the features that vary in the node, a uniform cut between that feature's minimum and maximum,
    and the split of the node's instances. The result is one flat node table in which tree t's root
    is node t.
    """
    n_trees, psi = samples.shape
    inst_x = x[samples.reshape(-1)]
    inst_node = np.repeat(np.arange(n_trees), psi)
    feature = [np.full(n_trees, -1, dtype=np.int64)]
    cut = [np.zeros(n_trees)]
    left = [np.full(n_trees, -1, dtype=np.int64)]
    right = [np.full(n_trees, -1, dtype=np.int64)]
    size = [np.full(n_trees, psi, dtype=np.int64)]
    depth = [np.zeros(n_trees, dtype=np.int64)]
    n_nodes = n_trees
    level_start = 0
    for d in range(max_depth):
        sizes = np.concatenate(size)
        level_nodes = np.arange(level_start, n_nodes)
        open_nodes = level_nodes[sizes[level_nodes] > 1]
        if len(open_nodes) == 0:
            break
        in_open = np.isin(inst_node, open_nodes)
        idx = np.flatnonzero(in_open)
        order = idx[np.argsort(inst_node[idx], kind="stable")]
        nodes_sorted = inst_node[order]
        starts = np.flatnonzero(np.r_[True, nodes_sorted[1:] != nodes_sorted[:-1]])
        node_ids = nodes_sorted[starts]
        xs = inst_x[order]
        lo = np.minimum.reduceat(xs, starts, axis=0)
        hi = np.maximum.reduceat(xs, starts, axis=0)
        varying = hi > lo
        count = varying.sum(axis=1)
        u_feature = rng.random(len(node_ids))
        u_cut = rng.random(len(node_ids))
        splits = count > 0
        if not splits.any():
            break
        k = np.floor(u_feature * count).astype(np.int64)
        chosen = np.argmax(varying.cumsum(axis=1) > k[:, None], axis=1)
        rows = np.arange(len(node_ids))
        cuts = lo[rows, chosen] + u_cut * (hi[rows, chosen] - lo[rows, chosen])
        split_ids = node_ids[splits]
        m = len(split_ids)
        left_ids = n_nodes + 2 * np.arange(m)
        right_ids = left_ids + 1
        feat_all = np.concatenate(feature)
        cut_all = np.concatenate(cut)
        left_all = np.concatenate(left)
        right_all = np.concatenate(right)
        feat_all[split_ids] = chosen[splits]
        cut_all[split_ids] = cuts[splits]
        left_all[split_ids] = left_ids
        right_all[split_ids] = right_ids
        # route every instance of a split node to its child
        pos = np.full(n_nodes, -1, dtype=np.int64)
        pos[split_ids] = np.arange(m)
        inst_pos = pos[inst_node]
        moving = inst_pos >= 0
        f_inst = feat_all[inst_node[moving]]
        go_left = inst_x[moving, :][np.arange(moving.sum()), f_inst] < cut_all[inst_node[moving]]
        new_node = np.where(go_left, left_ids[inst_pos[moving]], right_ids[inst_pos[moving]])
        inst_node[moving] = new_node
        child_sizes = np.bincount(new_node - n_nodes, minlength=2 * m)
        feature = [feat_all, np.full(2 * m, -1, dtype=np.int64)]
        cut = [cut_all, np.zeros(2 * m)]
        left = [left_all, np.full(2 * m, -1, dtype=np.int64)]
        right = [right_all, np.full(2 * m, -1, dtype=np.int64)]
        size = [np.concatenate(size), child_sizes.astype(np.int64)]
        depth = [np.concatenate(depth), np.full(2 * m, d + 1, dtype=np.int64)]
        level_start = n_nodes
        n_nodes += 2 * m
    return {
        "feature": np.concatenate(feature),
        "cut": np.concatenate(cut),
        "left": np.concatenate(left),
        "right": np.concatenate(right),
        "size": np.concatenate(size),
        "depth": np.concatenate(depth),
        "roots": np.arange(n_trees),
    }


def forest_path_lengths(x: np.ndarray, forest: dict[str, np.ndarray]) -> np.ndarray:
    """Mean over the forest's trees of each row's path length, all trees traversed together."""
    node = np.tile(forest["roots"], (len(x), 1))
    rows = np.arange(len(x))[:, None]
    feature = forest["feature"]
    while True:
        f = feature[node]
        active = f >= 0
        if not active.any():
            break
        fa = np.where(active, f, 0)
        go_left = x[rows, fa] < forest["cut"][node]
        nxt = np.where(go_left, forest["left"][node], forest["right"][node])
        node = np.where(active, nxt, node)
    h = forest["depth"][node] + c_factor(forest["size"][node])
    return h.mean(axis=1)


def stack_trees(trees: Sequence[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """One flat node table from separately grown trees (each with its root at local node 0)."""
    offsets = np.cumsum([0] + [len(t["feature"]) for t in trees[:-1]])
    out = {k: np.concatenate([t[k] for t in trees]) for k in ["feature", "cut", "size", "depth"]}
    for k in ["left", "right"]:
        out[k] = np.concatenate([np.where(t[k] >= 0, t[k] + o, -1) for t, o in zip(trees, offsets)])
    out["roots"] = offsets.astype(np.int64)
    return out


def fit_forest_local(x: np.ndarray, n_trees: int, max_samples: int, seed: int):
    """Fit a forest on one group's rows: each tree samples without replacement from rng(seed)."""
    n = len(x)
    psi = min(max_samples, n)
    rng = np.random.default_rng(seed)
    samples = np.stack([
        rng.choice(n, size=psi, replace=False) if psi < n else rng.permutation(n) for _ in range(n_trees)
    ]) if n else np.zeros((n_trees, 0), dtype=np.int64)
    return grow_forest(x, samples, rng, depth_limit(psi)), psi


def score_forest(x: np.ndarray, forest: dict[str, np.ndarray], sample_size: int) -> np.ndarray:
    """-2^(-mean path length / c(sample size)) for a forest grown by ``grow_forest``."""
    if len(x) == 0:
        return np.zeros(0)
    norm = float(c_factor([sample_size])[0])
    if norm == 0.0:
        return np.full(len(x), -0.5)
    return -np.power(2.0, -forest_path_lengths(x, forest) / norm)


FLAG_COLUMNS = "anomaly_raw double, anomaly_score int, anomaly_flag string"


def isolation_forest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    features: str = "features",
    n_trees: int = 100,
    max_samples: int = 256,
    seed: int = 42,
    contamination: float = 0.15,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One forest per key, fitted and scored on that key's rows; returns keys, order and flags.

    ``carry`` columns pass through unchanged, so callers need no join back to the input (the
    output is still partitioned by the keys, which later per-key windows reuse).
    """
    keys = list(keys)
    carry = [c for c in carry if c not in keys and c != order]
    schema_fields = [df.schema[k] for k in keys] + [df.schema[order]] + [df.schema[c] for c in carry]
    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema_fields)
    out_schema = f"{key_ddl}, {FLAG_COLUMNS}"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        x = np.array(pdf[features].tolist(), dtype=float).reshape(len(pdf), -1)
        forest, psi = fit_forest_local(x, n_trees, max_samples, seed)
        raw, score, flag = flag_frame(score_forest(x, forest, psi), contamination)
        out = pdf[keys + [order] + carry].copy()
        out["anomaly_raw"] = raw
        out["anomaly_score"] = score.astype("int32")
        out["anomaly_flag"] = flag
        return out

    return df.select(*keys, order, *carry, features).groupBy(*keys).applyInPandas(run, out_schema)


def _tree_seed(seed: int, tree: int) -> np.random.Generator:
    return np.random.default_rng([seed, tree])


def pooled_isolation_forest(
    df: DataFrame,
    keys: Sequence[str],
    features: str = "features",
    n_trees: int = 100,
    max_samples: int = 256,
    seed: int = 42,
    contamination: float = 0.15,
) -> DataFrame:
    """One forest over all rows of ``df``; ``keys`` identify a row and seed its sampling."""
    keys = list(keys)
    spark = df.sparkSession
    # The forest makes several passes (count, sampling, scoring, threshold); materialise the
    # input once in the shared state folder so its upstream plan runs a single time.
    from ledgerlens.session import new_run_dir

    staged_path = new_run_dir(spark, "pooled_forest_input")
    df.select(*keys, features).write.parquet(staged_path)
    df = spark.read.parquet(staged_path)
    n_rows = df.count()
    psi = min(max_samples, n_rows)
    if psi == 0:
        return df.select(*keys).withColumn("anomaly_raw", F.lit(None).cast("double")).withColumn(
            "anomaly_score", F.lit(None).cast("int")).withColumn("anomaly_flag", F.lit(None).cast("string")).limit(0)

    limit = depth_limit(psi)
    node_schema = "tree int, node int, feature int, cut double, left int, right int, size int, depth int"

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("h", kind="mergesort").head(psi)
        t = int(pdf["tree"].iloc[0])
        x = np.array(pdf["features"].tolist(), dtype=float).reshape(len(pdf), -1)
        tree = fit_tree(x, _tree_seed(seed, t), limit)
        n = len(tree["feature"])
        return pd.DataFrame({
            "tree": np.full(n, t, dtype=np.int32), "node": np.arange(n, dtype=np.int32),
            "feature": tree["feature"].astype(np.int32), "cut": tree["cut"],
            "left": tree["left"].astype(np.int32), "right": tree["right"].astype(np.int32),
            "size": tree["size"].astype(np.int32), "depth": tree["depth"].astype(np.int32),
        })

    hashed = df.select(F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"), *keys, features).select(
        "tree", F.xxhash64(F.lit(seed), "tree", *keys).alias("h"), features
    )
    # Ten deviations above the expected number: a tree practically never gets too few rows, and then the share doubles.
    share = (psi + 10 * math.sqrt(psi)) / n_rows
    while True:
        drawn = hashed.where(F.col("h") <= min(int((share - 0.5) * 2.0**64), 2**63 - 1))
        nodes = drawn.groupBy("tree").applyInPandas(grow, node_schema).toPandas()
        if share >= 1 or (nodes.loc[nodes["node"] == 0, "size"] == psi).sum() == n_trees:
            break
        share *= 2
    forest = []
    for _, g in nodes.sort_values(["tree", "node"]).groupby("tree", sort=True):
        forest.append({k: g[k].to_numpy(dtype=(float if k == "cut" else np.int64)) for k in
                       ["feature", "cut", "left", "right", "size", "depth"]})
    b_forest = spark.sparkContext.broadcast(stack_trees(forest))
    key_fields = [df.schema[k] for k in keys]
    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = b_forest.value
        for pdf in batches:
            x = np.array(pdf[features].tolist(), dtype=float).reshape(len(pdf), -1)
            out = pdf[keys].copy()
            out["score"] = score_forest(x, trees, psi) if len(pdf) else np.zeros(0)
            yield out

    scored = df.select(*keys, features).mapInPandas(score, f"{key_ddl}, score double")
    from ledgerlens.operators.quantiles import exact_percentile

    scored_path = new_run_dir(spark, "pooled_forest_scores")
    scored.write.parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    threshold = exact_percentile(scored, "score", contamination)
    raw = F.col("score") - F.lit(threshold)
    return scored.select(
        *keys,
        raw.alias("anomaly_raw"),
        F.when(raw < 0, F.lit(-1)).otherwise(F.lit(1)).cast("int").alias("anomaly_score"),
        F.when(raw < 0, F.lit("ANOMALY")).otherwise(F.lit("NORMAL")).alias("anomaly_flag"),
    )
