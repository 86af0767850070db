SELECT * FROM {{snapshot_gap_registry}} h
