-- Every delivery with its parsed detail and its outcome.
SELECT
    *,
    event_source || ':' || detail_type AS record_source,
    CASE
        WHEN (detail_type, event_source) NOT IN (
            ('WorkflowRunStateChange', 'lab.workflowmanager'),
            ('FastqStateChange', 'lab.fastqmanager'),
            ('SequenceRunStateChange', 'lab.sequencerunmanager'),
            ('SequenceRunLibraryLinkingChange', 'lab.sequencerunmanager'),
            ('MetadataStateChange', 'lab.metadatamanager'),
            ('VariantMonitoringResult', 'lab.variantmonitoring')
        ) THEN 'unrouted'
        WHEN json_type(doc) = 'OBJECT' AND CASE detail_type
            WHEN 'FastqStateChange' THEN json_type(doc, '$.library') = 'OBJECT'
            WHEN 'MetadataStateChange' THEN lower(doc ->> '$.model') = 'library'
                AND len(json_keys(doc, '$.data')) > 0
            ELSE true
        END THEN 'accepted'
        ELSE 'rejected'
    END AS outcome
FROM (SELECT *, try_cast(detail AS JSON) AS doc FROM bus_events)
