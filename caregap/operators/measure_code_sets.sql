SELECT * FROM {{_spec_codes}} x
