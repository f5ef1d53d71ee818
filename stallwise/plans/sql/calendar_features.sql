SELECT order_id, year(bought)::INT AS purchase_year, month(bought)::INT AS purchase_month,
       day(bought)::INT AS purchase_day, hour(bought)::INT AS purchase_hour,
       (isodow(bought) - 1)::INT AS weekday_no,
       strftime(bought, '%B') AS month_name, strftime(bought, '%b') AS month_short,
       strftime(bought, '%A') AS weekday_name, strftime(bought, '%a') AS weekday_short,
       strftime(bought, '%Y%m') AS year_month, strftime(bought, '%Y%m%d') AS year_month_day,
       (hour(bought) > 6)::INT + (hour(bought) > 12)::INT + (hour(bought) > 18)::INT AS daypart_no,
       ['Madrugrada', 'Mañana', 'Tarde', 'Noche'][daypart_no + 1] AS daypart
FROM (SELECT order_id, order_purchase_timestamp AS bought FROM filled_orders)
