SELECT oui, vendor
FROM registry_entries
QUALIFY line_no = max(line_no) OVER (PARTITION BY oui)
