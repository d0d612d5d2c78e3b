with c as (
    select report_month, cast(count(*) as bigint) as row_count from monthly_performance group by all
),
s as (
    select report_month, row_count,
           count(row_count) over w as n, avg(row_count) over w as mean, stddev_samp(row_count) over w as sd
    from c window w as (order by report_month rows between unbounded preceding and 1 preceding)
)
select report_month, row_count,
       case when n >= 3 then mean end as trailing_mean,
       case when n >= 3 then sd end as trailing_sd,
       case when n >= 3 and sd <> 0 then (row_count - mean) / sd end as z_score,
       coalesce(n >= 3 and sd <> 0 and abs((row_count - mean) / sd) > 3, false) as is_anomaly
from s
