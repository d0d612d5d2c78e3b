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
seq as (
    select loan_id, months_on_book, report_month, product_type, delinquency_bucket, loan_status,
           lag(delinquency_bucket) over w as pb, lag(loan_status) over w as ps,
           row_number() over w as rn
    from pay window w as (partition by loan_id order by months_on_book)
),
events as (
    select loan_id, cast(months_on_book as integer) as months_on_book, report_month,
           case when rn = 1 then 'origination'
                when delinquency_bucket is distinct from pb then 'delinquency_transition'
                else 'lifecycle_transition' end as event_type,
           product_type,
           case when rn = 1 then null else pb end as from_bucket, delinquency_bucket as to_bucket,
           case when rn = 1 then null else ps end as from_status, loan_status as to_status
    from seq
    where rn = 1 or delinquency_bucket is distinct from pb
       or (loan_status is distinct from ps and loan_status in ('paid_off', 'defaulted', 'recovery_complete'))
),
ranked as (select *, row_number() over (partition by loan_id order by months_on_book desc) as r from events)
select loan_id, to_bucket as current_bucket, to_status as current_status,
       months_on_book as last_event_months_on_book, report_month as last_event_month,
       event_type as last_event_type,
       to_status in ('paid_off', 'defaulted', 'recovery_complete') as is_terminal
from ranked where r = 1
