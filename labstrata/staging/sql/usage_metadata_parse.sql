-- Each distinct metadata text, split into pairs and classified.
WITH texts AS (
    SELECT metadata, count(*) AS line_count, string_split(metadata, '|') AS pairs
    FROM clean_usage
    WHERE metadata <> ''
    GROUP BY metadata
),
pairs AS (
    SELECT
        *,
        split_part(pair, ':', 1) AS name,
        nullif(substr(pair, strpos(pair, ':') + 1), '') AS value
    FROM (SELECT *, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place FROM texts)
),
named AS (
    SELECT
        metadata,
        line_count,
        last(value ORDER BY place) FILTER (name = 'id') AS execution_id,
        last(value ORDER BY place) FILTER (name = 'license') AS license,
        last(value ORDER BY place) FILTER (name = 'pipelineUuid') AS definition_uuid,
        last(value ORDER BY place) FILTER (name = 'status') AS status,
        last(value ORDER BY place) FILTER (name = 'reference') AS ref,
        bool_or(name = 'reference') AS has_ref
    FROM pairs
    GROUP BY ALL
),
matched AS (
    SELECT
        *,
        regexp_extract(
            ref,
            '^([^-]+)--([^-]+)--(.+)--(.+)--([0-9]{8}[A-Za-z0-9]{8})-([0-9a-fA-F-]{36})$',
            ['domain', 'type', 'name', 'version', 'run', 'uuid']
        ) AS long,
        regexp_extract(ref, '^(.*)-([0-9a-fA-F-]{36})$', ['raw', 'uuid']) AS short
    FROM named
)
SELECT
    metadata, line_count, execution_id, license, definition_uuid, status,
    nullif(long.domain, '') AS ref_domain,
    nullif(long.type, '') AS ref_type,
    nullif(long.name, '') AS workflow_name,
    nullif(long.version, '') AS workflow_version,
    nullif(long.run, '') AS portal_run_id,
    CASE
        WHEN long.uuid <> '' THEN 'workflow_run'
        WHEN short.uuid <> '' THEN 'uuid_only'
        WHEN has_ref THEN 'unknown'
        ELSE 'no_reference'
    END AS ref_format,
    CASE WHEN ref_format = 'uuid_only' THEN short.raw END AS reference_raw,
    coalesce(nullif(long.uuid, ''), nullif(short.uuid, '')) AS ref_uuid,
    execution_id = ref_uuid AS id_matches_reference
FROM matched
