SELECT object_type, full_name, bool_or(by_report) AS in_report,
       bool_or(NOT by_report) AS in_relationship
FROM direct_uses
GROUP BY ALL
