with loans_d as (select distinct * from loans),
panel_d as (select distinct * from monthly_performance),
pay as (
    select p.loan_id, p.period as months_on_book, p.report_month, p.product_type,
           l.borrower_id, l.score_band, l.origination_month, l.credit_limit, l.principal_amount,
           l.interest_rate, l.term_months, l.product_type as loan_product_type,
           p.beginning_balance, p.draw_amount, p.scheduled_payment, p.actual_payment,
           p.principal_paid, p.interest_paid, p.interest_charged, p.ending_balance,
           p.principal_writeoff, p.recovery_amount, p.utilization_rate,
           p.delinquency_bucket, p.loan_status, p.is_prepayment
    from panel_d p join loans_d l on p.loan_id = l.loan_id
),
m as (
    select borrower_id, report_month, max(case delinquency_bucket when 'dpd_30' then 1 when 'dpd_60' then 2
             when 'dpd_90_plus' then 3 when 'default' then 4 else 0 end) as sev
    from pay group by borrower_id, report_month
),
mb as (
    select borrower_id, report_month,
           case sev when 1 then 'dpd_30' when 2 then 'dpd_60' when 3 then 'dpd_90_plus'
                when 4 then 'default' else 'current' end as bucket
    from m
),
chg as (
    select *, lag(bucket) over (partition by borrower_id order by report_month) as prev,
           row_number() over (partition by borrower_id order by report_month) as rn
    from mb
),
versions as (
    select borrower_id, report_month as valid_from, bucket,
           row_number() over (partition by borrower_id order by report_month) as version_number,
           lead(report_month) over (partition by borrower_id order by report_month) as next_from
    from chg where rn = 1 or bucket is distinct from prev
),
borrowers_d as (select distinct * from borrowers)
select p.loan_id, cast(p.months_on_book as integer) as months_on_book, p.report_month, p.borrower_id,
       cast(v.version_number as integer) as version_number, v.bucket as version_bucket,
       b.score_band as version_score_band
from pay p
left join borrowers_d b on p.borrower_id = b.borrower_id
left join versions v on b.borrower_id = v.borrower_id
    and v.valid_from <= p.report_month and p.report_month < coalesce(v.next_from, date '9999-12-31')
