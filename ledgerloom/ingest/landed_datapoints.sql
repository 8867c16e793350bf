-- Every datapoint of every sound landing.
WITH taxonomies AS (
    SELECT landing_id, unnest(map_entries((payload -> 'facts')::MAP(TEXT, JSON))) AS entry
    FROM {{ingest/sound_landings}}
), tags AS (
    SELECT landing_id, entry.key AS taxonomy,
        unnest(map_entries(entry.value::MAP(TEXT, JSON))) AS concept
    FROM taxonomies
), units AS (
    SELECT landing_id, taxonomy, concept.key AS tag,
        unnest(map_entries((concept.value -> 'units')::MAP(TEXT, JSON[]))) AS entry
    FROM tags
), points AS (
    SELECT landing_id, taxonomy, tag, entry.key AS unit,
        (generate_subscripts(entry.value, 1) - 1)::INT AS pos, unnest(entry.value) AS point
    FROM units
)
SELECT * EXCLUDE (point), point ->> 'start' AS period_start, point ->> 'end' AS period_end,
    (point ->> 'val')::DECIMAL(20, 4) AS val, point ->> 'accn' AS accn,
    (point ->> 'fy')::INT AS fy, point ->> 'form' AS form, point ->> 'filed' AS filed
FROM points
