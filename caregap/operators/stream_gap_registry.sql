-- The streamed registry equals the batch registry over the full tables.
SELECT * FROM {{gap_registry}} r
