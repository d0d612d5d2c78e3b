with loans_d as (select distinct loan_id, product_type, origination_month from loans),
closed as (
    select loan_id, min(report_month) as month from monthly_performance
    where loan_status in ('paid_off', 'recovery_complete') group by loan_id
),
due as (
    select l.loan_id, l.product_type,
           cast(unnest(generate_series(l.origination_month + interval 1 month,
                coalesce(c.month, (select max(report_month) from monthly_performance)), interval 1 month)) as date) as report_month
    from loans_d l left join closed c on l.loan_id = c.loan_id
),
came as (
    select loan_id, report_month, greatest(0, date_diff('month', report_month, cast(min(report_year_month) || '-01' as date))) as delay
    from monthly_performance group by loan_id, report_month
)
select d.report_month, d.product_type, count(*) as accounts_due,
       count(*) filter (where delay = 0) as on_time, count(*) filter (where delay > 0) as late,
       count(*) filter (where delay is null) as missing, cast(coalesce(max(delay), 0) as integer) as longest_delay,
       count(*) filter (where delay = 0) / count(*) as on_time_rate
from due d left join came c on d.loan_id = c.loan_id and d.report_month = c.report_month
group by d.report_month, d.product_type
