"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is an independent statement of one job's result over the input
tables registered as views under their names; the test suite runs it in
DuckDB and compares it with the Spark job.  Usable coordinate points are
lines whose fields 5 and 6 (0-based), trimmed of characters up to U+0020, are
finite numbers; the nearest centroid is the least squared distance, ties to
the lowest cluster id.
"""

# Usable (line_id, line, x, y) for positions 5 and 6, and the saved 8-centroid model.
_POINTS = r"""
WITH s AS (
  SELECT line_id, line, string_split(line, ',') AS f FROM city_lines
), t AS (
  SELECT line_id, line, f,
         regexp_replace(coalesce(f[6], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a,
         regexp_replace(coalesce(f[7], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b
  FROM s
), u AS (
  SELECT line_id, line, f, try_cast(a AS DOUBLE) AS x, try_cast(b AS DOUBLE) AS y
  FROM t WHERE a <> '' AND b <> ''
), pts AS (
  SELECT * FROM u WHERE isfinite(x) AND isfinite(y)
)"""


def _model(set_id: str) -> str:
    return f"""
, model AS (
  SELECT cluster, centroid[1]::DOUBLE AS cx, centroid[2]::DOUBLE AS cy
  FROM centroid_sets WHERE set_id = '{set_id}'
), dist AS (
  SELECT p.line_id, p.line, p.f, p.x, p.y, m.cluster,
         (p.x - m.cx) * (p.x - m.cx) + (p.y - m.cy) * (p.y - m.cy) AS sq_dist
  FROM pts p CROSS JOIN model m
), lab AS (
  SELECT * FROM dist
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY sq_dist, cluster) = 1
)"""


_SAVED = _POINTS + _model("coordinates_k8_saved")

CLUSTER_SIZES_SQL = _SAVED + """
SELECT m.cluster, count(l.line_id)::BIGINT AS n_rows,
       count(l.line_id) / (SELECT count(*) FROM lab) AS share
FROM model m LEFT JOIN lab l USING (cluster) GROUP BY m.cluster
"""

WITHIN_CLUSTER_SSE_SQL = _SAVED + """
SELECT m.cluster, count(l.line_id)::BIGINT AS n_rows, coalesce(sum(l.sq_dist), 0.0) AS sse,
       CASE WHEN count(l.line_id) > 0 THEN sum(l.sq_dist) / count(l.line_id) END AS mean_sq_dist
FROM model m LEFT JOIN lab l USING (cluster) GROUP BY m.cluster
"""

CENTROID_DISTANCES_SQL = _SAVED + """
SELECT line_id, cluster, sq_dist FROM dist
"""

UPDATE_CENTROIDS_SQL = _SAVED + """
SELECT cluster, [avg(x), avg(y)] AS centroid, count(*)::BIGINT AS n_rows FROM lab GROUP BY cluster
"""

CLUSTER_PROFILES_SQL = _SAVED + """
SELECT cluster, 1 AS dim, count(*)::BIGINT AS n_rows, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean_value, stddev_samp(x) AS stddev_value FROM lab GROUP BY cluster
UNION ALL
SELECT cluster, 2 AS dim, count(*)::BIGINT, min(y), max(y), avg(y), stddev_samp(y) FROM lab GROUP BY cluster
"""

CLUSTER_COUNTRY_MIX_SQL = _SAVED + """
, per AS (SELECT cluster, f[1] AS country, count(*) AS n FROM lab GROUP BY cluster, f[1])
SELECT cluster, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_countries,
       arg_min(country, (-n, country)) AS top_country, max(n) / sum(n) AS top_share
FROM per GROUP BY cluster
"""

CLUSTER_REPRESENTATIVES_SQL = _SAVED + """
SELECT cluster, arg_min(line_id, (sq_dist, line_id)) AS line_id,
       arg_min(f[2], (sq_dist, line_id)) AS city, min(sq_dist) AS sq_dist
FROM lab GROUP BY cluster
"""

FARTHEST_POINTS_PER_CLUSTER_SQL = _SAVED + """
SELECT cluster, rank::INTEGER AS rank, line_id, sq_dist FROM (
  SELECT cluster, line_id, sq_dist,
         row_number() OVER (PARTITION BY cluster ORDER BY sq_dist DESC, line_id) AS rank
  FROM lab) WHERE rank <= 5
"""

DISTANCE_OUTLIERS_SQL = _SAVED + """
, m AS (SELECT cluster, avg(sq_dist) AS mean_sq FROM lab GROUP BY cluster)
SELECT l.line_id, l.cluster, l.sq_dist, l.sq_dist / m.mean_sq AS ratio
FROM lab l JOIN m USING (cluster) WHERE m.mean_sq > 0 AND l.sq_dist > 9 * m.mean_sq
"""

CLUSTER_REGION_ROLLUP_SQL = _SAVED + """
SELECT f[1] AS country, f[4] AS region, cluster, count(*)::BIGINT AS n_rows
FROM lab GROUP BY GROUPING SETS ((f[1], f[4], cluster), (f[1], cluster), (cluster), ())
"""

COMPARE_LABELINGS_SQL = _POINTS + """
, ma AS (SELECT cluster, centroid[1] AS cx, centroid[2] AS cy FROM centroid_sets WHERE set_id = 'coordinates_k8_saved')
, mb AS (SELECT cluster, centroid[1] AS cx, centroid[2] AS cy FROM centroid_sets WHERE set_id = 'coordinates_k6_start1')
, la AS (SELECT line_id, cluster FROM pts CROSS JOIN ma
         QUALIFY row_number() OVER (PARTITION BY line_id
           ORDER BY (x - cx) * (x - cx) + (y - cy) * (y - cy), cluster) = 1)
, lb AS (SELECT line_id, cluster FROM pts CROSS JOIN mb
         QUALIFY row_number() OVER (PARTITION BY line_id
           ORDER BY (x - cx) * (x - cx) + (y - cy) * (y - cy), cluster) = 1)
SELECT la.cluster AS cluster_a, lb.cluster AS cluster_b, count(*)::BIGINT AS n_rows
FROM la JOIN lb USING (line_id) GROUP BY 1, 2
"""

SORT_LABELED_LINES_SQL = _SAVED + """
SELECT row_number() OVER (ORDER BY encode(line || ',' || cluster::VARCHAR))::BIGINT AS position,
       line || ',' || cluster::VARCHAR AS labeled_line
FROM lab
"""

CENTROID_SHIFT_SQL = """
WITH o AS (SELECT cluster, centroid FROM centroid_sets WHERE set_id = 'coordinates_k6_start1'),
     n AS (SELECT cluster, centroid FROM centroid_sets WHERE set_id = 'coordinates_k6_start2')
SELECT o.cluster,
       CASE WHEN n.centroid IS NOT NULL THEN
         (o.centroid[1] - n.centroid[1]) * (o.centroid[1] - n.centroid[1])
         + (o.centroid[2] - n.centroid[2]) * (o.centroid[2] - n.centroid[2]) END AS sq_shift,
       coalesce((o.centroid[1] - n.centroid[1]) * (o.centroid[1] - n.centroid[1])
         + (o.centroid[2] - n.centroid[2]) * (o.centroid[2] - n.centroid[2]) < 0.1, false) AS settled
FROM o LEFT JOIN n USING (cluster)
"""

CENTROID_SEPARATION_SQL = """
WITH m AS (SELECT cluster, centroid FROM centroid_sets WHERE set_id = 'coordinates_k50'),
     d AS (SELECT a.cluster, b.cluster AS other,
                  (a.centroid[1] - b.centroid[1]) * (a.centroid[1] - b.centroid[1])
                  + (a.centroid[2] - b.centroid[2]) * (a.centroid[2] - b.centroid[2]) AS sq
           FROM m a JOIN m b ON a.cluster <> b.cluster)
SELECT cluster, arg_min(other, (sq, other)) AS nearest_cluster, min(sq) AS sq_dist FROM d GROUP BY cluster
"""

LLOYD_STEP_SQL = _POINTS + _model("coordinates_k50") + """
, agg AS (SELECT cluster, avg(x) AS mx, avg(y) AS my, count(*) AS n FROM lab GROUP BY cluster)
, j AS (
  SELECT m.cluster, m.cx, m.cy, coalesce(a.mx, m.cx) AS nx, coalesce(a.my, m.cy) AS ny,
         coalesce(a.n, 0)::BIGINT AS n_rows
  FROM model m LEFT JOIN agg a USING (cluster))
SELECT cluster, [nx, ny] AS centroid, n_rows,
       (cx - nx) * (cx - nx) + (cy - ny) * (cy - ny) AS sq_shift,
       (cx - nx) * (cx - nx) + (cy - ny) * (cy - ny) < 0.1 AS settled
FROM j
"""

CONVERGENCE_STATUS_SQL = f"""
WITH step AS ({LLOYD_STEP_SQL})
SELECT count(*) FILTER (WHERE settled)::INTEGER AS n_settled, count(*)::INTEGER AS k,
       count(*) FILTER (WHERE settled) = count(*) AS converged FROM step
"""

READ_DELIMITED_LINES_SQL = """
SELECT line_id, line, len(string_split(line, ','))::INTEGER AS n_fields, string_split(line, ',') AS fields
FROM city_lines
"""

DROP_INCOMPLETE_ROWS_SQL = r"""
WITH s AS (SELECT line_id, string_split(line, ',') AS f FROM city_lines),
t AS (
  SELECT line_id,
    [regexp_replace(coalesce(f[5], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
     regexp_replace(coalesce(f[6], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
     regexp_replace(coalesce(f[7], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')] AS a
  FROM s),
u AS (SELECT line_id, a, list_transform(a, lambda v: try_cast(v AS DOUBLE)) AS x FROM t)
SELECT line_id, x AS features FROM u
WHERE list_bool_and(list_transform(a, lambda v: v <> ''))
  AND list_bool_and(list_transform(x, lambda v: v IS NOT NULL AND isfinite(v)))
"""

LINE_PARSE_REPORT_SQL = r"""
WITH s AS (SELECT file_name, line, string_split(line, ',') AS f FROM city_lines),
t AS (
  SELECT file_name, line, len(f) AS n,
    regexp_replace(coalesce(f[6], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a,
    regexp_replace(coalesce(f[7], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b
  FROM s),
c AS (
  SELECT file_name, n,
    CASE WHEN line = '' THEN 'empty' WHEN n < 7 THEN 'short'
         WHEN a = '' OR b = '' THEN 'missing'
         WHEN NOT (isfinite(try_cast(a AS DOUBLE)) AND isfinite(try_cast(b AS DOUBLE))) THEN 'nonfinite'
         ELSE 'usable' END AS cls
  FROM t)
SELECT file_name, count(*)::BIGINT AS n_lines,
  count(*) FILTER (WHERE cls = 'empty')::BIGINT AS n_empty,
  count(*) FILTER (WHERE cls = 'short')::BIGINT AS n_short,
  count(*) FILTER (WHERE cls = 'missing')::BIGINT AS n_missing,
  count(*) FILTER (WHERE cls = 'nonfinite')::BIGINT AS n_nonfinite,
  count(*) FILTER (WHERE cls = 'usable')::BIGINT AS n_usable,
  count(*) FILTER (WHERE n > 7)::BIGINT AS n_wide
FROM c GROUP BY file_name
"""

DUPLICATE_LINES_REPORT_SQL = """
SELECT line, count(*)::BIGINT AS n_copies, min(line_id) AS first_line_id,
       count(DISTINCT file_name)::BIGINT AS n_files
FROM city_lines WHERE line <> '' GROUP BY line HAVING count(*) >= 2
"""

REDELIVERED_FILES_SQL = """
WITH d AS (
  SELECT file_name, arrived_at,
         string_agg(line_no::VARCHAR || chr(1) || line, chr(2) ORDER BY line_no, line) AS content,
         count(*) AS n
  FROM city_lines GROUP BY file_name, arrived_at)
SELECT file_name, count(*)::BIGINT AS n_deliveries, sum(n)::BIGINT AS n_rows,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       count(DISTINCT content) = 1 AS same_content
FROM d GROUP BY file_name HAVING count(*) >= 2
"""

DISTINCT_FEATURE_VECTORS_SQL = r"""
WITH s AS (SELECT string_split(line, ',') AS f FROM city_lines),
t AS (
  SELECT regexp_replace(coalesce(f[5], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p4,
         regexp_replace(coalesce(f[6], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p5,
         regexp_replace(coalesce(f[7], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p6
  FROM s),
v AS (SELECT CASE WHEN p4 <> '' AND isfinite(try_cast(p4 AS DOUBLE)) THEN try_cast(p4 AS DOUBLE) + 0.0 END AS x4,
             CASE WHEN p5 <> '' AND isfinite(try_cast(p5 AS DOUBLE)) THEN try_cast(p5 AS DOUBLE) + 0.0 END AS x5,
             CASE WHEN p6 <> '' AND isfinite(try_cast(p6 AS DOUBLE)) THEN try_cast(p6 AS DOUBLE) + 0.0 END AS x6
      FROM t)
SELECT '4' AS positions, count(x4)::BIGINT AS n_usable, count(DISTINCT x4)::BIGINT AS n_distinct FROM v
UNION ALL
SELECT '5', count(x5)::BIGINT, count(DISTINCT x5)::BIGINT FROM v
UNION ALL
SELECT '5,6', count(*) FILTER (WHERE x5 IS NOT NULL AND x6 IS NOT NULL)::BIGINT,
       count(DISTINCT [x5, x6]) FILTER (WHERE x5 IS NOT NULL AND x6 IS NOT NULL)::BIGINT FROM v
"""

VALIDATE_CENTROID_SETS_SQL = """
WITH g AS (
  SELECT set_id, count(*) AS k, count(DISTINCT cluster) AS nd, min(cluster) AS lo, max(cluster) AS hi,
         count(*) FILTER (WHERE centroid IS NULL OR len(centroid) = 0) AS n_null,
         count(*) FILTER (WHERE centroid IS NULL) AS n_absent,
         min(len(centroid)) AS dmin, max(len(centroid)) AS dmax,
         count(*) FILTER (WHERE list_bool_or(list_transform(centroid,
             lambda x: x IS NULL OR isnan(x) OR isinf(x)))) AS n_bad
  FROM centroid_sets GROUP BY set_id),
r AS (
  SELECT *, CASE WHEN nd <> k OR lo <> 1 OR hi <> k THEN 'bad_ids'
                 WHEN n_null > 0 THEN 'null_centroid'
                 WHEN dmin <> dmax THEN 'mixed_dims'
                 WHEN n_bad > 0 THEN 'bad_value' END AS reason
  FROM g)
SELECT set_id, k::INTEGER AS k, CASE WHEN n_absent = 0 AND dmin = dmax THEN dmin END::INTEGER AS dim,
       reason IS NULL AS valid, reason
FROM r
"""

VALIDATE_JOB_ARGUMENTS_SQL = r"""
WITH sets AS (""" + VALIDATE_CENTROID_SETS_SQL + r"""),
a AS (
  SELECT request_id, start_set,
         regexp_replace(args, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS tr
  FROM job_args),
t AS (
  SELECT request_id, start_set,
         CASE WHEN tr = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(tr, '[ \t\n\x0B\f\r]+') END AS tok
  FROM a),
c AS (
  SELECT t.request_id, t.start_set, t.tok, len(t.tok) AS n, t.tok[3] AS ktok, t.tok[4:] AS pos,
         s.k AS set_k, s.dim AS set_dim, s.valid AS set_ok
  FROM t LEFT JOIN sets s ON s.set_id = t.start_set),
r AS (
  SELECT *,
    CASE WHEN n < 4 THEN 'too_few_arguments'
         WHEN NOT (regexp_full_match(ktok, '[+-]?[0-9]{1,30}') AND try_cast(ktok AS HUGEINT) BETWEEN 1 AND 2147483647)
           THEN 'bad_k'
         WHEN list_bool_or(list_transform(pos, lambda p: NOT (regexp_full_match(p, '[+-]?[0-9]{1,30}')
                AND try_cast(p AS HUGEINT) BETWEEN 0 AND 2147483647))) THEN 'bad_position'
         WHEN tok[1] = tok[2] OR tok[1] = tok[2] || '-centroids' OR tok[1] = tok[2] || '-tmp'
           THEN 'overlapping_paths'
         WHEN start_set IS NOT NULL AND (set_ok IS NULL OR NOT set_ok) THEN 'bad_start_set'
         WHEN start_set IS NOT NULL AND (set_k <> try_cast(ktok AS INTEGER) OR set_dim <> n - 3)
           THEN 'start_set_mismatch'
    END AS reason
  FROM c)
SELECT request_id, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN try_cast(ktok AS INTEGER) END AS k,
       CASE WHEN reason IS NULL THEN list_transform(pos, lambda p: p::INTEGER) END AS positions,
       reason
FROM r
"""

LABEL_CITY_FILE_WITH_MODEL_SQL = _SAVED + """
SELECT line_id, cluster, sq_dist, line || ',' || cluster::VARCHAR AS labeled_line FROM lab
"""


# ---------------------------------------------------------------- whole fits
# A fit as a recursive CTE: each step assigns usable points to the nearest
# centroid of the previous step, averages, keeps empty clusters in place and
# sets ``done`` when every squared shift is below 0.1; it stops when done or
# after 100 steps.

_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def _points_at(positions) -> str:
    fields = ",\n         ".join(
        f"regexp_replace(coalesce(f[{p + 1}], ''), {_TRIM}, '', 'g') AS a{j}" for j, p in enumerate(positions)
    )
    casts = ", ".join(f"try_cast(a{j} AS DOUBLE) AS x{j}" for j in range(len(positions)))
    nonempty = " AND ".join(f"a{j} <> ''" for j in range(len(positions)))
    finite = " AND ".join(f"isfinite(x{j})" for j in range(len(positions)))
    return f"""
WITH RECURSIVE s AS (
  SELECT line_id, line, string_split(line, ',') AS f FROM city_lines
), t AS (
  SELECT line_id, line, f,
         {fields}
  FROM s
), u AS (
  SELECT line_id, line, f, {casts} FROM t WHERE {nonempty}
), pts AS (
  SELECT * FROM u WHERE {finite}
)"""


def _fit_cte(
    positions, set_id: str, points: str | None = None, start_iter: int = 0, init: str | None = None,
    start_rows: str | None = None,
) -> str:
    n = len(positions)
    cs = ", ".join(f"c{j}" for j in range(n))
    init = init or ", ".join(f"centroid[{j + 1}]::DOUBLE" for j in range(n))
    dist = " + ".join(f"(p.x{j} - f.c{j}) * (p.x{j} - f.c{j})" for j in range(n))
    shift = " + ".join(f"(o{j} - c{j}) * (o{j} - c{j})" for j in range(n))
    means = ", ".join(f"fsum(x{j}) / count(*) AS m{j}" for j in range(n))
    xs = ", ".join(f"p.x{j}" for j in range(n))
    news = ", ".join(f"coalesce(a.m{j}, c.c{j}) AS c{j}" for j in range(n))
    olds = ", ".join(f"c.c{j} AS o{j}" for j in range(n))
    return (points or _points_at(positions)) + f"""
, fit(iter, cluster, {cs}, n, sq_shift, done) AS (
  SELECT {start_iter}, cluster, {init}, 0::BIGINT, 0.0::DOUBLE, false
  FROM {start_rows or f"centroid_sets WHERE set_id = '{set_id}'"}
  UNION ALL
  SELECT iter, cluster, {cs}, n, {shift} AS sq_shift,
         bool_and({shift} < 0.1) OVER () AS done
  FROM (
    SELECT c.iter + 1 AS iter, c.cluster, {news}, {olds}, coalesce(a.n, 0)::BIGINT AS n
    FROM fit c LEFT JOIN (
      SELECT cluster, {means}, count(*) AS n FROM (
        SELECT p.line_id, {xs}, f.cluster
        FROM pts p, fit f
        WHERE NOT f.done AND f.iter < 100
        QUALIFY row_number() OVER (PARTITION BY p.line_id ORDER BY {dist}, f.cluster) = 1
      ) GROUP BY cluster
    ) a USING (cluster)
    WHERE NOT c.done AND c.iter < 100
  )
), final AS (
  SELECT * FROM fit WHERE iter = (SELECT max(iter) FROM fit)
), labels AS (
  SELECT p.*, f.cluster, {dist} AS d
  FROM pts p, final f
  QUALIFY row_number() OVER (PARTITION BY p.line_id ORDER BY {dist}, f.cluster) = 1
)"""


FIT_CITY_MODEL_SQL = _fit_cte((5, 6), "coordinates_k50") + """
SELECT cluster, [c0, c1] AS centroid, n AS n_rows, iter::INTEGER AS rounds, done AS converged FROM final
"""

CONVERGENCE_HISTORY_SQL = _fit_cte((5, 6), "coordinates_k50") + """
SELECT iter::INTEGER AS round, count(*) FILTER (WHERE sq_shift < 0.1)::INTEGER AS n_settled,
       max(sq_shift) AS max_sq_shift, count(*) FILTER (WHERE n = 0)::INTEGER AS n_empty
FROM fit WHERE iter > 0 GROUP BY iter
"""

CLUSTER_COORDINATES_2D_SQL = _fit_cte((5, 6), "coordinates_k50") + """
SELECT line_id, x0 AS latitude, x1 AS longitude, cluster FROM labels
"""

CLUSTER_CITY_FILE_SQL = _fit_cte((5, 6), "coordinates_k50") + """
SELECT line_id, line || ',' || cluster::VARCHAR AS labeled_line, cluster FROM labels
"""

CLUSTER_LATITUDE_1D_SQL = _fit_cte((5,), "latitude_k100") + """
SELECT line_id, x0 AS latitude, cluster FROM labels
"""

CLUSTER_POPULATION_1D_SQL = _fit_cte((4,), "population_k10") + """
SELECT line_id, x0 AS population, cluster FROM labels
"""


def _vector_points(dim: int = 8) -> str:
    xs = ", ".join(f"features[{j + 1}]::DOUBLE AS x{j}" for j in range(dim))
    return f"""
WITH RECURSIVE pts AS (
  SELECT row_number() OVER () AS line_id, vector_id, {xs}
  FROM point_vectors
  WHERE features IS NOT NULL AND len(features) = {dim}
    AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v)))
)"""


_VECTORS = _fit_cte(tuple(range(8)), "vectors_k12", _vector_points())

FIT_CLUSTERS_SQL = _VECTORS + """
SELECT cluster, [c0, c1, c2, c3, c4, c5, c6, c7] AS centroid, n AS n_rows, iter::INTEGER AS rounds,
       done AS converged FROM final
"""

CLUSTER_POINT_VECTORS_SQL = _VECTORS + """
SELECT vector_id, cluster FROM labels
"""

ASSIGN_NEAREST_CENTROID_SQL = _vector_points() + """
, m AS (SELECT cluster, centroid FROM centroid_sets WHERE set_id = 'vectors_k12')
SELECT vector_id, cluster, d AS sq_dist FROM (
  SELECT p.line_id, p.vector_id, m.cluster,
         (p.x0 - m.centroid[1]) * (p.x0 - m.centroid[1]) + (p.x1 - m.centroid[2]) * (p.x1 - m.centroid[2])
         + (p.x2 - m.centroid[3]) * (p.x2 - m.centroid[3]) + (p.x3 - m.centroid[4]) * (p.x3 - m.centroid[4])
         + (p.x4 - m.centroid[5]) * (p.x4 - m.centroid[5]) + (p.x5 - m.centroid[6]) * (p.x5 - m.centroid[6])
         + (p.x6 - m.centroid[7]) * (p.x6 - m.centroid[7]) + (p.x7 - m.centroid[8]) * (p.x7 - m.centroid[8]) AS d
  FROM pts p, m
  QUALIFY row_number() OVER (PARTITION BY p.line_id ORDER BY d, m.cluster) = 1)
"""


_NEAREST_VECTORS = "WITH nearest AS (" + ASSIGN_NEAREST_CENTROID_SQL.replace("p.line_id, p.vector_id,", "p.*,").replace(
    "SELECT vector_id, cluster, d AS sq_dist FROM", "SELECT * FROM") + ")"

SILHOUETTE_BY_CLUSTER_SQL = _NEAREST_VECTORS + f"""
, size AS (SELECT cluster, count(*) AS n FROM nearest GROUP BY cluster)
, mean AS (
  SELECT a.line_id, a.cluster, b.cluster AS other, sum(sqrt({" + ".join(f"(a.x{j} - b.x{j}) * (a.x{j} - b.x{j})" for j in range(8))})) AS d
  FROM nearest a, nearest b GROUP BY ALL)
, ab AS (
  SELECT line_id, m.cluster, max(d / nullif(n - 1, 0)) FILTER (other = m.cluster) AS a, min(d / n) FILTER (other <> m.cluster) AS b
  FROM mean m JOIN size ON size.cluster = other GROUP BY ALL)
SELECT cluster, count(*) AS n_rows, avg(CASE WHEN greatest(a, b) > 0 AND a IS NOT NULL AND b IS NOT NULL THEN (b - a) / greatest(a, b) ELSE 0 END) AS mean_silhouette
FROM ab GROUP BY cluster
"""

FIND_DENSE_AREAS_SQL = _POINTS.replace("WITH s", "WITH RECURSIVE s") + """
, near AS (SELECT a.line_id AS a, b.line_id AS b, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS d FROM pts a, pts b WHERE d <= 0.03)
, core AS (SELECT a AS id FROM near GROUP BY a HAVING count(*) >= 5)
, edge AS (SELECT a, b FROM near WHERE a IN (FROM core) AND b IN (FROM core))
, walk AS (SELECT id AS a, id AS b FROM core UNION SELECT walk.a, edge.b FROM walk JOIN edge ON walk.b = edge.a)
, least AS (SELECT a AS id, min(b) AS first FROM walk GROUP BY a)
, area AS (SELECT id, dense_rank() OVER (ORDER BY first)::INTEGER AS area FROM least)
, border AS (SELECT a AS id, min((d, area)) AS best FROM near JOIN area ON b = id WHERE a NOT IN (FROM core) GROUP BY a)
SELECT line_id, CASE WHEN area IS NOT NULL THEN 'core' WHEN best IS NOT NULL THEN 'border' ELSE 'noise' END AS kind, coalesce(area, best[2]) AS area
FROM pts LEFT JOIN area ON area.id = line_id LEFT JOIN border ON border.id = line_id
"""


def _sweep_row(label_sql: str, set_id: str) -> str:
    return f"""SELECT * FROM ({_fit_cte((5, 6), set_id)}
SELECT {label_sql} AS key, (SELECT max(iter) FROM fit)::INTEGER AS rounds,
       (SELECT bool_and(done) FROM final) AS converged,
       (SELECT sum(d) FROM labels) AS sse,
       (SELECT count(*) FROM final f WHERE NOT EXISTS (SELECT 1 FROM labels l WHERE l.cluster = f.cluster))::INTEGER
         AS n_empty)"""


ELBOW_SWEEP_SQL = "SELECT key::INTEGER AS k, rounds, converged, sse, n_empty FROM (\n" + "\nUNION ALL\n".join(
    _sweep_row(str(k), f"coordinates_sweep_k{k}") for k in range(2, 13)
) + "\n)"

BEST_OF_RESTARTS_SQL = (
    "WITH r AS (\n"
    + "\nUNION ALL\n".join(_sweep_row(f"'coordinates_k6_start{i}'", f"coordinates_k6_start{i}") for i in range(1, 6))
    + "\n)\nSELECT key AS start_set, rounds, converged, sse,\n"
    "       key = (SELECT key FROM r WHERE sse <= (SELECT min(sse) FROM r) * (1 + 1e-9)\n"
    "              ORDER BY encode(key) LIMIT 1) AS chosen FROM r"
)


AMBIGUOUS_ASSIGNMENTS_SQL = _POINTS + _model("coordinates_k50").replace(
    "QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY sq_dist, cluster) = 1",
    "QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY sq_dist, cluster) <= 2",
) + """
, ranked AS (
  SELECT line_id, cluster, sq_dist,
         row_number() OVER (PARTITION BY line_id ORDER BY sq_dist, cluster) AS r
  FROM lab)
SELECT a.line_id, a.cluster AS cluster_1, b.cluster AS cluster_2, a.sq_dist AS d1, b.sq_dist AS d2
FROM ranked a JOIN ranked b ON a.line_id = b.line_id AND a.r = 1 AND b.r = 2
WHERE b.sq_dist - a.sq_dist <= 1e-9 * greatest(b.sq_dist, 1.0)
"""

CENTROID_SILHOUETTE_SQL = _vector_points() + """
, m AS (SELECT cluster, centroid FROM centroid_sets WHERE set_id = 'vectors_k12')
, d AS (
  SELECT p.line_id, m.cluster,
         (p.x0 - m.centroid[1]) * (p.x0 - m.centroid[1]) + (p.x1 - m.centroid[2]) * (p.x1 - m.centroid[2])
         + (p.x2 - m.centroid[3]) * (p.x2 - m.centroid[3]) + (p.x3 - m.centroid[4]) * (p.x3 - m.centroid[4])
         + (p.x4 - m.centroid[5]) * (p.x4 - m.centroid[5]) + (p.x5 - m.centroid[6]) * (p.x5 - m.centroid[6])
         + (p.x6 - m.centroid[7]) * (p.x6 - m.centroid[7]) + (p.x7 - m.centroid[8]) * (p.x7 - m.centroid[8]) AS sq,
         row_number() OVER (PARTITION BY p.line_id ORDER BY sq, m.cluster) AS r
  FROM pts p, m)
, s AS (
  SELECT a.cluster, sqrt(a.sq) AS da, sqrt(b.sq) AS db
  FROM d a JOIN d b ON a.line_id = b.line_id AND a.r = 1 AND b.r = 2)
SELECT cluster, count(*)::BIGINT AS n_rows,
       avg(CASE WHEN da = 0 AND db = 0 THEN 0.0 ELSE (db - da) / greatest(da, db) END) AS mean_score
FROM s GROUP BY cluster
"""

SELECT_FEATURE_VECTORS_SQL = r"""
WITH s AS (SELECT line_id, string_split(line, ',') AS f FROM city_lines),
t AS (
  SELECT line_id,
         regexp_replace(coalesce(f[7], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a6,
         regexp_replace(coalesce(f[6], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a5
  FROM s)
SELECT line_id,
       CASE WHEN a6 = '' OR a5 = '' THEN NULL
            ELSE [a6::DOUBLE, a5::DOUBLE, a5::DOUBLE] END AS features
FROM t
"""


INCREMENTAL_LABEL_NEW_FILES_SQL = _SAVED + """
SELECT line_id, cluster FROM lab
"""

RESUME_FIT_FROM_SAVED_CENTROIDS_SQL = _fit_cte((5, 6), "coordinates_k6_start1", start_iter=3) + """
SELECT cluster, [c0, c1] AS centroid, iter::INTEGER AS rounds, done AS converged FROM final
"""

_STANDARDIZED_POINTS = _points_at((5, 6)).replace(
    "), pts AS (\n  SELECT * FROM u WHERE isfinite(x0) AND isfinite(x1)\n)",
    """), raw AS (
  SELECT * FROM u WHERE isfinite(x0) AND isfinite(x1)
), st AS (
  SELECT avg(x0) AS m0, stddev_pop(x0) AS s0, avg(x1) AS m1, stddev_pop(x1) AS s1 FROM raw
), pts AS (
  SELECT raw.line_id, (raw.x0 - st.m0) / st.s0 AS x0, (raw.x1 - st.m1) / st.s1 AS x1 FROM raw, st
)""",
)

CLUSTER_STANDARDIZED_COORDINATES_SQL = _fit_cte(
    (5, 6),
    "coordinates_k8_saved",
    points=_STANDARDIZED_POINTS,
    init="(centroid[1] - (SELECT m0 FROM st)) / (SELECT s0 FROM st), "
    "(centroid[2] - (SELECT m1 FROM st)) / (SELECT s1 FROM st)",
) + """
SELECT line_id, cluster, x0 AS z_lat, x1 AS z_lon FROM labels
"""

CLUSTER_PER_COUNTRY_SQL = _points_at((5, 6)) + """
, cpts AS (SELECT line_id, f[1] AS country, x0 + 0.0 AS x0, x1 + 0.0 AS x1 FROM pts)
, firsts AS (SELECT country, x0, x1, min(line_id) AS first_id FROM cpts GROUP BY country, x0, x1)
, start AS (
  SELECT country, row_number() OVER (PARTITION BY country ORDER BY first_id) AS cluster, x0 AS c0, x1 AS c1
  FROM firsts QUALIFY cluster <= 3)
, fit(country, iter, cluster, c0, c1, done) AS (
  SELECT country, 0, cluster::INTEGER, c0, c1, false FROM start
  UNION ALL
  SELECT country, iter, cluster, c0, c1,
         bool_and((o0 - c0) * (o0 - c0) + (o1 - c1) * (o1 - c1) < 0.1) OVER (PARTITION BY country) AS done
  FROM (
    SELECT c.country, c.iter + 1 AS iter, c.cluster, coalesce(a.m0, c.c0) AS c0, coalesce(a.m1, c.c1) AS c1,
           c.c0 AS o0, c.c1 AS o1
    FROM fit c LEFT JOIN (
      SELECT country, cluster, avg(x0) AS m0, avg(x1) AS m1 FROM (
        SELECT p.line_id, p.country, p.x0, p.x1, f.cluster
        FROM cpts p JOIN fit f ON p.country = f.country
        WHERE NOT f.done AND f.iter < 100
        QUALIFY row_number() OVER (PARTITION BY p.line_id
          ORDER BY (p.x0 - f.c0) * (p.x0 - f.c0) + (p.x1 - f.c1) * (p.x1 - f.c1), f.cluster) = 1
      ) GROUP BY country, cluster
    ) a ON a.country = c.country AND a.cluster = c.cluster
    WHERE NOT c.done AND c.iter < 100
  )
)
, final AS (SELECT * FROM fit QUALIFY iter = max(iter) OVER (PARTITION BY country))
, lab AS (
  SELECT p.country, f.cluster FROM cpts p JOIN final f ON p.country = f.country
  QUALIFY row_number() OVER (PARTITION BY p.line_id
    ORDER BY (p.x0 - f.c0) * (p.x0 - f.c0) + (p.x1 - f.c1) * (p.x1 - f.c1), f.cluster) = 1)
SELECT f.country, f.cluster, [f.c0, f.c1] AS centroid,
       (SELECT count(*) FROM lab l WHERE l.country = f.country AND l.cluster = f.cluster)::BIGINT AS n_rows,
       f.iter::INTEGER AS rounds, f.done AS converged
FROM final f
"""

# Java Double.valueOf grammar, emulated: decimal and exponent literals with an
# optional d/D/f/F suffix, hexadecimal floating literals, NaN and Infinity.
_UPLOAD_FIELDS = """
WITH s AS (SELECT upload_line_id, string_split(line, ',') AS f FROM upload_lines),
t AS (
  SELECT upload_line_id,
         [regexp_replace(coalesce(f[6], ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
          regexp_replace(coalesce(f[7], ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')] AS a
  FROM s),
v AS (
  SELECT upload_line_id, a,
    list_transform(a, lambda x: CASE
      WHEN regexp_full_match(x, '[+-]?(NaN|Infinity)') THEN x::DOUBLE
      WHEN regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?')
        THEN regexp_replace(x, '[fFdD]$', '')::DOUBLE
      WHEN regexp_full_match(x, '[+-]?0[xX]([0-9a-fA-F]*)[.]?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[fFdD]?')
           AND regexp_full_match(x, '[+-]?0[xX]([0-9a-fA-F]+[.]?[0-9a-fA-F]*|[.][0-9a-fA-F]+)[pP].*')
        THEN (CASE WHEN x LIKE '-%' THEN -1.0 ELSE 1.0 END)
             * (coalesce(try_cast('0x' || regexp_extract(x, '0[xX]([0-9a-fA-F]*)', 1) AS UBIGINT), 0)
                + coalesce(try_cast('0x' || regexp_extract(x, '[.]([0-9a-fA-F]+)', 1) AS UBIGINT), 0)
                  / pow(16, length(regexp_extract(x, '[.]([0-9a-fA-F]+)', 1))))
             * pow(2, regexp_extract(x, '[pP]([+-]?[0-9]+)', 1)::INTEGER)
    END) AS x
  FROM t),
c AS (
  SELECT upload_line_id,
    CASE WHEN list_bool_and(list_transform(x, lambda y: y IS NOT NULL AND isfinite(y))) THEN 'usable'
         WHEN list_bool_or(list_transform(list_zip(a, x), lambda z: z[1] <> '' AND z[2] IS NULL)) THEN 'malformed'
         ELSE 'incomplete' END AS status,
    x
  FROM v)"""

QUARANTINE_UPLOAD_LINES_SQL = _UPLOAD_FIELDS + """
SELECT upload_line_id, status, CASE WHEN status = 'usable' THEN x END AS features FROM c
"""

LABEL_UPLOAD_LINES_WITH_MODEL_SQL = _UPLOAD_FIELDS + """
, m AS (SELECT cluster, centroid FROM centroid_sets WHERE set_id = 'coordinates_k8_saved')
SELECT upload_line_id, cluster FROM (
  SELECT c.upload_line_id, m.cluster,
         (c.x[1] - m.centroid[1]) * (c.x[1] - m.centroid[1]) + (c.x[2] - m.centroid[2]) * (c.x[2] - m.centroid[2]) AS d
  FROM c, m WHERE c.status = 'usable'
  QUALIFY row_number() OVER (PARTITION BY c.upload_line_id ORDER BY d, m.cluster) = 1)
"""


def _embedding_points(dim: int = 64) -> str:
    xs = ", ".join(f"embedding[{j + 1}]::DOUBLE AS x{j}" for j in range(dim))
    return f"""
WITH RECURSIVE pts AS (
  SELECT vec_id AS line_id, vec_id, {xs}
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = {dim}
    AND list_bool_and(list_transform(embedding, lambda v: v IS NOT NULL AND isfinite(v)))
), firsts AS (
  SELECT list_value({", ".join(f"x{j} + 0.0" for j in range(dim))}) AS v, min(vec_id) AS first_id
  FROM pts GROUP BY v
), start AS (
  SELECT row_number() OVER (ORDER BY first_id)::INTEGER AS cluster, v AS centroid FROM firsts
  QUALIFY cluster <= 10
)"""


CLUSTER_EMBEDDINGS_SQL = _fit_cte(tuple(range(64)), "", points=_embedding_points(), start_rows="start") + """
SELECT vec_id, cluster FROM labels
"""

# Uploaded lines take part with negative ids.
MATCH_UPLOADS_TO_KNOWN_PLACES_SQL = _POINTS.replace(
    "FROM city_lines", "FROM (SELECT line_id, line FROM city_lines UNION ALL SELECT -1 - upload_line_id, line FROM upload_lines)") + """
SELECT -1 - u.line_id AS upload_line_id, p.line_id, (u.x - p.x) * (u.x - p.x) + (u.y - p.y) * (u.y - p.y) AS sq_dist
FROM pts u JOIN pts p ON u.line_id < 0 AND p.line_id >= 0
QUALIFY row_number() OVER (PARTITION BY u.line_id ORDER BY sq_dist, p.line_id) = 1
"""
