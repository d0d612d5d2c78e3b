with pay as (
    select p.*, l.interest_rate, l.credit_limit
    from (select distinct * from monthly_performance) p join (select distinct * from loans) l on p.loan_id = l.loan_id
),
first_default as (
    select loan_id, product_type, period, beginning_balance, credit_limit
    from pay where delinquency_bucket = 'default'
    qualify row_number() over (partition by loan_id order by period) = 1
),
workouts as (
    select d.product_type, p.loan_id, sum(p.principal_writeoff) as lost,
           sum(case when p.period >= d.period then p.recovery_amount / power(1 + p.interest_rate / 12, p.period - d.period) end) as recovered
    from pay p join first_default d on p.loan_id = d.loan_id
    where p.loan_id in (select loan_id from pay where loan_status = 'recovery_complete')
    group by d.product_type, p.loan_id
),
lgd as (
    select product_type, count(*) as n, 1 - sum(recovered) / nullif(cast(sum(lost) as double), 0) as observed from workouts group by product_type
),
ccf as (
    select d.product_type, count(*) as n,
           cast(sum(d.beginning_balance - p.ending_balance) as double) / cast(sum(d.credit_limit - p.ending_balance) as double) as observed
    from first_default d join pay p on p.loan_id = d.loan_id and p.period = d.period - 12
    where d.product_type = 'credit_card' and p.ending_balance < d.credit_limit group by d.product_type
)
select r.product_type, coalesce(lgd.n, 0) as workout_count, lgd.observed as observed_lgd, r.lgd_rate,
       coalesce(ccf.n, 0) as conversion_count, ccf.observed as observed_ccf, e.ccf_rate
from ecl_lgd_parameters r left join ecl_ead_parameters e on r.product_type = e.product_type
left join lgd on r.product_type = lgd.product_type left join ccf on r.product_type = ccf.product_type
