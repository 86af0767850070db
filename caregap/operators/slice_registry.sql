SELECT * FROM {{_runner_slice}} s
