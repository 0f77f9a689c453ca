SELECT seq, reason, line FROM ${checked_log_lines} WHERE reason IS NOT NULL
