-- The age band scores of each operating system at the weight 0.1.
SELECT judge_os, COLUMNS('device_')::DOUBLE
FROM (VALUES ('iOS', 0.07, 0.06, 0.05, 0.04, 0.03, 0.02), ('Android', 0.08, 0.07, 0.06, 0.05, 0.04, 0.03))
     scores(judge_os, device_18_24, device_25_29, device_30_34, device_35_39, device_40_49, device_50)
