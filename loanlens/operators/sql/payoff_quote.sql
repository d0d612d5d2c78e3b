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
last_pay as (
    select *, row_number() over (partition by loan_id order by months_on_book desc) as r from pay
)
select loan_id, report_month as as_of_month, ending_balance as open_balance,
       cast(round_even(cast(ending_balance as double) * 100 * interest_rate / 12, 0) / 100 as decimal(12, 2)) as next_interest,
       cast(ending_balance + cast(round_even(cast(ending_balance as double) * 100 * interest_rate / 12, 0) / 100 as decimal(12, 2)) as decimal(12, 2)) as payoff_amount
from last_pay
where r = 1 and loan_product_type in ('personal_loan', 'auto_loan', 'mortgage')
  and loan_status = 'active' and delinquency_bucket = 'current'
