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
agg as (
    select loan_id,
           min(report_month) as first_payment_month,
           min(case when case delinquency_bucket when 'dpd_30' then 1 when 'dpd_60' then 2
             when 'dpd_90_plus' then 3 when 'default' then 4 else 0 end >= 1 then report_month end) as first_dpd30_month,
           min(case when case delinquency_bucket when 'dpd_30' then 1 when 'dpd_60' then 2
             when 'dpd_90_plus' then 3 when 'default' then 4 else 0 end >= 2 then report_month end) as first_dpd60_month,
           min(case when case delinquency_bucket when 'dpd_30' then 1 when 'dpd_60' then 2
             when 'dpd_90_plus' then 3 when 'default' then 4 else 0 end >= 3 then report_month end) as first_dpd90_month,
           min(case when delinquency_bucket = 'default' then report_month end) as default_month,
           min(case when loan_status = 'paid_off' then report_month end) as payoff_month,
           min(case when is_prepayment then report_month end) as prepayment_month,
           min(case when loan_status = 'recovery_complete' then report_month end) as recovery_month,
           max(months_on_book) as last_mob
    from pay group by loan_id
),
last_row as (
    select p.loan_id, p.report_month as last_report_month, p.months_on_book as total_months_on_book,
           p.loan_status as final_status, p.ending_balance as final_ending_balance
    from pay p join agg a on p.loan_id = a.loan_id and p.months_on_book = a.last_mob
),
lifecycle as (
    select l.loan_id, l.product_type, l.score_band, l.origination_month,
           a.first_payment_month, a.first_dpd30_month, a.first_dpd60_month, a.first_dpd90_month,
           a.default_month, a.payoff_month, a.prepayment_month, a.recovery_month,
           r.last_report_month, cast(r.total_months_on_book as integer) as total_months_on_book,
           r.final_status, r.final_ending_balance,
           a.default_month is not null as is_defaulted,
           a.prepayment_month is not null as is_prepaid,
           a.payoff_month is not null as is_paid_off,
           a.recovery_month is not null as is_recovered,
           r.final_status in ('paid_off', 'defaulted', 'recovery_complete') as is_terminal
    from loans_d l left join agg a on l.loan_id = a.loan_id left join last_row r on l.loan_id = r.loan_id
)
select o.score_band, lc.product_type, cast(count(*) as bigint) as loan_count,
       avg(case when lc.is_defaulted then 1.0 else 0.0 end) as default_share,
       avg(case when lc.is_prepaid then 1.0 else 0.0 end) as prepayment_share
from lifecycle lc left join loans_d o on lc.loan_id = o.loan_id group by all
