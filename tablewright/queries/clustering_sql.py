"""DuckDB reference query for assignment to predefined centers. Jobs that fit clusters have no reference query."""

from tablewright.queries.vocabulary_sql import FLOWERS_SQL, z_score_sql

NEAREST_FLOWER_TYPE = f"""
    WITH scaled AS (
        SELECT flower_id, {z_score_sql("petal_width")} AS x, {z_score_sql("sepal_width")} AS y
        FROM {FLOWERS_SQL} WHERE petal_width + sepal_width IS NOT NULL
    ),
    measured AS (
        SELECT flower_id,
            [pow(x - c[1], 2) + pow(y - c[2], 2) FOR c IN [[-1.1, 1.0], [-0.3, -1.2], [1.0, -0.5], [1.3, 1.0]]] AS d
        FROM scaled
    )
    SELECT flower_id, (list_position(d, list_min(d)) - 1)::INT AS cluster,
        'cluster_' || cluster::VARCHAR AS cluster_label, list_min(d) AS squared_distance
    FROM iris_flowers LEFT JOIN measured USING (flower_id)
"""
