-- Each metadata record's business id with that of every record that it links.
SELECT own.model, own.business_id AS own_id, other.business_id AS linked_id
FROM (SELECT *, unnest(linked_record_ids) AS linked FROM metadata_records) own
JOIN metadata_records other ON other.record_id = own.linked
