"""Reference SQL (DuckDB dialect) for the stored-model reports.

Each constant states what one job returns over tables registered under their
own names (stock_vectors, saved_canopies, saved_centroids). Distances fold
left to right with ``list_reduce``, the same order the engine uses, so the
results compare exactly.
"""

# L1 distance between two lists, folded from the first coordinate.
L1 = "list_reduce(list_transform(list_zip({a}, {b}), lambda x: abs(x[1] - x[2])), lambda s, y: s + y)"

VALID_POINTS = """
pts AS (
  SELECT point_id, name, features FROM stock_vectors
  WHERE len(features) = 30
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
)"""

CANOPY_OF_POINT = f"""
pc AS (
  SELECT point_id, any_value(name) AS name, any_value(features) AS features,
         arg_min(canopy_id, (d, canopy_id)) AS canopy_id, min(d) AS canopy_distance
  FROM (SELECT p.*, c.canopy_id, {L1.format(a="p.features", b="c.center")} AS d
        FROM pts p, saved_canopies c)
  GROUP BY point_id
)"""

LAST_CENTROIDS = """
last AS (
  SELECT * FROM saved_centroids WHERE iteration = (SELECT max(iteration) FROM saved_centroids)
)"""

ASSIGNED = f"""
assigned AS (
  SELECT point_id, any_value(name) AS name, any_value(features) AS features, canopy_id,
         arg_min(centroid_id, (d, centroid_id)) AS centroid_id, min(d) AS distance
  FROM (SELECT pc.*, l.centroid_id, {L1.format(a="pc.features", b="l.centroid")} AS d
        FROM pc JOIN last l USING (canopy_id))
  GROUP BY point_id, canopy_id
)"""

LABELLED = """
numbered AS (
  SELECT centroid_id, row_number() OVER (ORDER BY centroid, centroid_id) AS cluster
  FROM last WHERE centroid_id IN (SELECT centroid_id FROM assigned)
),
labelled AS (SELECT a.*, n.cluster FROM assigned a JOIN numbered n USING (centroid_id))"""

MODEL_CTE = "WITH " + ",".join([VALID_POINTS, CANOPY_OF_POINT, LAST_CENTROIDS, ASSIGNED, LABELLED])

LABEL_WITH_SAVED_MODEL_SQL = MODEL_CTE + """
SELECT point_id, name, canopy_id, centroid_id, cluster, distance FROM labelled"""

ASSIGN_CANOPY_SQL = "WITH " + ",".join([VALID_POINTS, CANOPY_OF_POINT]) + """
SELECT point_id, canopy_id, canopy_distance AS distance FROM pc"""

ASSIGN_CENTROID_SQL = MODEL_CTE + """
SELECT point_id, canopy_id, centroid_id, distance FROM assigned"""

CLUSTER_SIZES_SQL = MODEL_CTE + """
SELECT cluster, centroid_id, canopy_id, count(*) AS points, count(DISTINCT name) AS names,
       count(*) / sum(count(*)) OVER () AS share
FROM labelled GROUP BY cluster, centroid_id, canopy_id"""

CLUSTER_DISPERSION_SQL = MODEL_CTE + """
SELECT centroid_id, canopy_id, count(*) AS points, sum(distance) AS total,
       sum(distance) / count(*) AS mean, max(distance) AS largest
FROM assigned GROUP BY centroid_id, canopy_id"""

CLUSTER_REPRESENTATIVES_SQL = MODEL_CTE + """
SELECT * FROM (
  SELECT centroid_id, row_number() OVER (PARTITION BY centroid_id ORDER BY distance, point_id) AS rank,
         point_id, name, distance FROM assigned)
WHERE rank <= 5"""

CLUSTER_OUTLIERS_SQL = MODEL_CTE + """
SELECT * FROM (
  SELECT centroid_id, row_number() OVER (PARTITION BY centroid_id ORDER BY distance DESC, point_id) AS rank,
         point_id, name, distance FROM assigned)
WHERE rank <= 10"""

CANOPY_RESTRICTION_EFFECT_SQL = MODEL_CTE + f""",
nearest_any AS (
  SELECT point_id, arg_min(centroid_id, (d, centroid_id)) AS global_centroid_id, min(d) AS global_distance
  FROM (SELECT p.point_id, l.centroid_id, {L1.format(a="p.features", b="l.centroid")} AS d FROM pts p, last l)
  GROUP BY point_id
)
SELECT a.point_id, a.canopy_id, a.centroid_id, a.distance AS restricted_distance,
       g.global_centroid_id, g.global_distance
FROM assigned a JOIN nearest_any g USING (point_id)
WHERE g.global_centroid_id <> a.centroid_id"""

CLUSTER_DAY_PROFILE_SQL = MODEL_CTE + """
SELECT centroid_id, p, avg(v) AS mean, min(v) AS least, max(v) AS greatest
FROM (SELECT centroid_id, unnest(generate_series(1, 30)) AS p, unnest(features) AS v FROM assigned)
GROUP BY centroid_id, p"""

NAME_CLUSTER_SPREAD_SQL = MODEL_CTE + """,
per AS (SELECT name, centroid_id, count(*) AS n FROM assigned WHERE name IS NOT NULL GROUP BY name, centroid_id)
SELECT name, sum(n) AS points, count(*) AS centroids,
       arg_max(centroid_id, (n, -centroid_id)) AS top_centroid,
       max(n) / sum(n) AS top_share
FROM per GROUP BY name HAVING count(*) >= 2"""

CENTROID_DISTANCES_SQL = "WITH " + LAST_CENTROIDS + f"""
SELECT a.centroid_id AS centroid_a, b.centroid_id AS centroid_b, a.canopy_id = b.canopy_id AS same_canopy,
       {L1.format(a="a.centroid", b="b.centroid")} AS distance
FROM last a JOIN last b ON a.centroid_id < b.centroid_id"""

CENTER_DISTANCES_SQL = "WITH " + VALID_POINTS + f"""
SELECT p.point_id, c.canopy_id, {L1.format(a="p.features", b="c.center")} AS distance
FROM pts p, saved_canopies c"""

NEAREST_TO_LEADERS_SQL = "WITH " + VALID_POINTS + f"""
SELECT * FROM (
  SELECT c.canopy_id,
         row_number() OVER (PARTITION BY c.canopy_id ORDER BY {L1.format(a="p.features", b="c.center")}, p.point_id) AS rank,
         p.point_id, p.name, {L1.format(a="p.features", b="c.center")} AS distance
  FROM pts p, saved_canopies c)
WHERE rank <= 20"""

CANOPY_CENTER_SPACING_SQL = f"""
SELECT a.canopy_id AS canopy_a, b.canopy_id AS canopy_b, {L1.format(a="a.center", b="b.center")} AS distance,
       {L1.format(a="a.center", b="b.center")} < 1200 AS too_close
FROM saved_canopies a JOIN saved_canopies b ON a.canopy_id < b.canopy_id"""

MODEL_LEADER_CHECK_SQL = """
SELECT c.canopy_id, c.leader_id, v.point_id IS NOT NULL AS found,
       coalesce(v.point_id IS NOT NULL AND v.features = c.center, false) AS same_features,
       v.name AS leader_name
FROM saved_canopies c LEFT JOIN stock_vectors v ON v.point_id = c.leader_id"""

UPDATE_CENTROIDS_SQL = "WITH " + ",".join(
    [VALID_POINTS, CANOPY_OF_POINT, "last AS (SELECT * FROM saved_centroids WHERE iteration = 0)", ASSIGNED]
) + """,
per AS (
  SELECT centroid_id, canopy_id, p, avg(v) AS m, count(*) AS size
  FROM (SELECT centroid_id, canopy_id, unnest(generate_series(1, 30)) AS p, unnest(features) AS v FROM assigned)
  GROUP BY centroid_id, canopy_id, p
)
SELECT centroid_id, canopy_id, list(m ORDER BY p) AS centroid, any_value(size) AS size
FROM per GROUP BY centroid_id, canopy_id"""

COST_BY_ITERATION_SQL = "WITH " + ",".join([VALID_POINTS, CANOPY_OF_POINT]) + f""",
per AS (
  SELECT pc.point_id, i.iteration, min({L1.format(a="pc.features", b="s.centroid")}) AS d
  FROM pc CROSS JOIN (SELECT DISTINCT iteration FROM saved_centroids) i
  LEFT JOIN saved_centroids s ON s.iteration = i.iteration AND s.canopy_id = pc.canopy_id
  GROUP BY pc.point_id, i.iteration
)
SELECT iteration, count(d) AS assigned, count(*) - count(d) AS unassigned, sum(d) AS cost,
       sum(d) / count(d) AS mean_cost
FROM per GROUP BY iteration"""

COUNT_MOVED_SQL = """
WITH cur AS (SELECT iteration, centroid_id, centroid FROM saved_centroids WHERE iteration >= 1),
prev AS (SELECT iteration + 1 AS iteration, centroid_id, centroid AS old FROM saved_centroids),
iters AS (SELECT DISTINCT iteration FROM cur),
j AS (
  SELECT coalesce(c.iteration, p.iteration) AS iteration, c.centroid_id AS here, c.centroid, p.old
  FROM cur c FULL JOIN prev p ON p.iteration = c.iteration AND p.centroid_id = c.centroid_id
)
SELECT iteration,
       count(here) AS centroids,
       count(*) FILTER (WHERE here IS NULL AND old IS NOT NULL) AS vanished,
       count(*) FILTER (WHERE here IS NOT NULL AND old IS NOT NULL AND
         list_max(list_transform(list_zip(centroid, old), lambda x: abs(x[1] - x[2]))) > 1e-9) AS moved_any,
       count(*) FILTER (WHERE here IS NOT NULL AND old IS NOT NULL AND
         coalesce(abs(list_filter(list_transform(list_zip(centroid, old), lambda x: x[1] - x[2]),
                                  lambda v: v <> 0)[1]) >= 1, false)) AS moved_first_diff
FROM j WHERE iteration IN (SELECT iteration FROM iters)
GROUP BY iteration"""

CENTROID_MOVEMENT_SQL = f"""
SELECT c.centroid_id, c.canopy_id, c.iteration, {L1.format(a="c.centroid", b="p.centroid")} AS shift,
       list_max(list_transform(list_zip(c.centroid, p.centroid), lambda x: abs(x[1] - x[2]))) AS max_step,
       c.size
FROM saved_centroids c JOIN saved_centroids p ON p.centroid_id = c.centroid_id AND p.iteration = c.iteration - 1
WHERE c.iteration >= 1"""

ASSIGNMENT_FLOWS_SQL = "WITH " + ",".join([VALID_POINTS, CANOPY_OF_POINT]) + f""",
per AS (
  SELECT pc.point_id, pc.canopy_id, i.iteration,
         arg_min(s.centroid_id, ({L1.format(a="pc.features", b="s.centroid")}, s.centroid_id)) AS c
  FROM pc CROSS JOIN (SELECT DISTINCT iteration FROM saved_centroids) i
  LEFT JOIN saved_centroids s ON s.iteration = i.iteration AND s.canopy_id = pc.canopy_id
  GROUP BY pc.point_id, pc.canopy_id, i.iteration
)
SELECT b.iteration, b.canopy_id, a.c AS from_centroid, b.c AS to_centroid, count(*) AS points
FROM per b JOIN per a ON a.point_id = b.point_id AND a.iteration = b.iteration - 1
WHERE b.iteration >= 1
GROUP BY b.iteration, b.canopy_id, a.c, b.c"""

LOAD_SAVED_MODEL_SQL = "WITH " + LAST_CENTROIDS + """
SELECT l.centroid_id, l.canopy_id, c.leader_id, c.center, c.quota, l.centroid, l.size, l.iteration
FROM last l JOIN saved_canopies c USING (canopy_id)"""

EXPORT_ASSIGNMENT_LINES_SQL = MODEL_CTE + """
SELECT point_id,
       coalesce(name, '') || ' [' || array_to_string(list_transform(features, lambda v: CAST(v AS VARCHAR)), ', ')
       || ']' || chr(9) || CAST(cluster AS VARCHAR) AS line
FROM labelled"""

CANOPY_OVERLAP_SQL = "WITH " + VALID_POINTS + f""",
near AS (
  SELECT p.point_id, p.name, c.canopy_id, {L1.format(a="p.features", b="c.center")} AS distance
  FROM pts p, saved_canopies c
  WHERE {L1.format(a="p.features", b="c.center")} < 1200
)
SELECT point_id, name, count(*) AS in_range, list_sort(list(canopy_id)) AS canopy_ids,
       arg_min(canopy_id, (distance, canopy_id)) AS nearest_canopy, min(distance) AS nearest_distance
FROM near GROUP BY point_id, name HAVING count(*) >= 2"""

STREAM_LABEL_VECTORS_SQL = MODEL_CTE + """
SELECT point_id, name, canopy_id, centroid_id, distance FROM assigned"""

STREAM_CLUSTER_COUNTS_SQL = MODEL_CTE + """
SELECT centroid_id, canopy_id, count(*) AS points FROM assigned GROUP BY centroid_id, canopy_id"""

STREAM_OUTLIER_ALERTS_SQL = MODEL_CTE + """
SELECT point_id, name, centroid_id, distance FROM assigned WHERE distance > 600"""


def assign_keyed(source: str, key: str) -> str:
    """Canopy-restricted assignment of the rows of CTE ``source`` (columns
    ``key``, name, features) to the stored model's last centroids."""
    return f"""
kc AS (
  SELECT {key}, any_value(name) AS name, any_value(features) AS features,
         arg_min(canopy_id, (d, canopy_id)) AS canopy_id
  FROM (SELECT s.*, c.canopy_id, {L1.format(a="s.features", b="c.center")} AS d FROM {source} s, saved_canopies c)
  GROUP BY {key}
),
{LAST_CENTROIDS.strip()},
ka AS (
  SELECT {key}, any_value(name) AS name, canopy_id, arg_min(centroid_id, (d, centroid_id)) AS centroid_id,
         min(d) AS distance
  FROM (SELECT kc.*, l.centroid_id, {L1.format(a="kc.features", b="l.centroid")} AS d FROM kc JOIN last l USING (canopy_id))
  GROUP BY {key}, canopy_id
)"""


KMEANS_STEP_JOB_SQL = MODEL_CTE + """,
per AS (
  SELECT centroid_id, canopy_id, p, avg(v) AS m, count(*) AS size
  FROM (SELECT centroid_id, canopy_id, unnest(generate_series(1, 30)) AS p, unnest(features) AS v FROM assigned)
  GROUP BY centroid_id, canopy_id, p
),
new AS (SELECT centroid_id, canopy_id, list(m ORDER BY p) AS centroid, any_value(size) AS size FROM per GROUP BY 1, 2)
SELECT n.centroid_id, n.canopy_id, n.centroid, n.size, l.iteration + 1 AS iteration,
       list_max(list_transform(list_zip(n.centroid, l.centroid), lambda x: abs(x[1] - x[2]))) > 1e-9 AS moved
FROM new n JOIN last l USING (centroid_id)"""


def first_fit(source: str, key: str, group: str, radius: float) -> str:
    """First-fit as a recursive CTE over CTE ``source`` (columns ``key``,
    ``group``, features, weight): in each round the lowest remaining id of a
    group leads, and every remaining row within ``radius`` of it joins it.
    Each round settles the rows the sequential scan would give that leader."""
    return f"""
ff_{source} AS (
  WITH RECURSIVE ff AS (
    SELECT {key} AS id, {group} AS grp, features, weight, CAST(NULL AS BIGINT) AS leader, false AS done
    FROM {source}
    UNION ALL
    SELECT id, grp, features, weight,
           CASE WHEN {L1.format(a="features", b="lvec")} < {radius} THEN lid END,
           {L1.format(a="features", b="lvec")} < {radius}
    FROM (SELECT *, first_value(id) OVER w AS lid, first_value(features) OVER w AS lvec
          FROM ff WHERE NOT done WINDOW w AS (PARTITION BY grp ORDER BY id))
  )
  SELECT * FROM ff WHERE done
)"""


def candidates_cte(radius: float) -> str:
    """Valid points, their shard and the first-fit candidates per shard."""
    return VALID_POINTS + """,
n AS (SELECT count(*) AS n FROM pts),
sp AS (
  SELECT point_id, features, 1 AS weight,
         point_id % CAST((SELECT greatest(4, ceil(n / 1e6)) FROM n) AS BIGINT) AS shard
  FROM pts
),""" + first_fit("sp", "point_id", "shard", radius) + """,
cand AS (
  SELECT f.leader AS leader_id, any_value(f.grp) AS shard, sum(f.weight) AS weight
  FROM ff_sp f GROUP BY f.leader
),
cands AS (SELECT c.leader_id, c.shard, p.features, c.weight, 0 AS one FROM cand c JOIN pts p ON p.point_id = c.leader_id)"""


def merged_cte(radius: float, merge_radius: float) -> str:
    """Candidates merged by first-fit into numbered canopies."""
    return candidates_cte(radius) + "," + first_fit("cands", "leader_id", "one", merge_radius) + """,
merged AS (
  SELECT row_number() OVER (ORDER BY f.leader) AS canopy_id, f.leader AS leader_id, sum(f.weight) AS weight
  FROM ff_cands f GROUP BY f.leader
),
canopies AS (SELECT m.canopy_id, m.leader_id, p.features AS center, m.weight FROM merged m JOIN pts p ON p.point_id = m.leader_id)"""


LOCAL_CANOPIES_SQL = "WITH " + candidates_cte(1200.0) + """
SELECT leader_id, shard, features AS center, weight FROM cands"""

MERGED = merged_cte(1200.0, 1200.0)

MERGE_CANOPIES_SQL = "WITH " + MERGED + """
SELECT canopy_id, leader_id, center, weight FROM canopies"""

WEIGHT_MEMBERSHIP_GAP_SQL = "WITH " + MERGED + f""",
near AS (
  SELECT p.point_id, arg_min(c.canopy_id, ({L1.format(a="p.features", b="c.center")}, c.canopy_id)) AS canopy_id
  FROM pts p, canopies c GROUP BY p.point_id
),
members AS (SELECT canopy_id, count(*) AS members FROM near GROUP BY canopy_id)
SELECT c.canopy_id, c.leader_id, c.weight, coalesce(m.members, 0) AS members, coalesce(m.members, 0) - c.weight AS gap
FROM canopies c LEFT JOIN members m USING (canopy_id)"""

CANOPY_STAGE_JOB_SQL = "WITH " + merged_cte(400.0, 1000.0) + """,
q AS (
  SELECT canopy_id, leader_id, weight,
         CAST(floor(CAST(CAST(CAST(CAST(weight AS FLOAT) / CAST((SELECT n FROM n) AS FLOAT) AS FLOAT)
                                   * CAST(5 AS FLOAT) AS FLOAT) AS DOUBLE) + 0.5) AS INTEGER) AS raw
  FROM canopies
),
quotas AS (
  SELECT *, CAST(least(c, 5) - least(c - raw, 5) AS BIGINT) AS quota
  FROM (SELECT *, sum(raw) OVER (ORDER BY canopy_id) AS c FROM q)
),
slots AS (SELECT canopy_id, leader_id, unnest(generate_series(1, quota)) AS slot FROM quotas WHERE quota > 0)
SELECT row_number() OVER (ORDER BY canopy_id, slot) AS centroid_id, canopy_id, leader_id,
       list_transform(generate_series(0, 29),
         lambda i: CAST(CAST(('0x' || substr(md5('42:' || canopy_id || ':' || slot || ':' || i), 1, 8)) AS BIGINT)
                        % 101 AS DOUBLE)) AS centroid
FROM slots"""
