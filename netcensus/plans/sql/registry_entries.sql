-- Every entry of the registry, split at its first marker and stripped of Unicode white space.
SELECT line_no, halves[1] AS oui, nullif(halves[2], '') AS vendor
FROM (
    SELECT line_no, [
        regexp_replace(half, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
        FOR half IN [left(line, marker - 1), substring(line, marker + 9)]
    ] AS halves
    FROM (SELECT *, strpos(line, '(base 16)') AS marker FROM oui_lines)
    WHERE marker > 0
)
WHERE oui != ''
