-- The heart-failure measure has no lab targets, so its lab-aware registry equals the plain one.
SELECT * FROM {{measure_registry}} r
