SELECT daypart_no, daypart, count(*) AS order_count
FROM {calendar_features}
WHERE daypart_no IS NOT NULL
GROUP BY ALL
