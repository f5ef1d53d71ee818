SELECT weekday_no, ['Lun', 'Mar', 'Mier', 'Jue', 'Vier', 'Sab', 'Dom'][weekday_no + 1] AS weekday_label,
       count(*) AS order_count
FROM {calendar_features}
WHERE weekday_no IS NOT NULL
GROUP BY ALL
