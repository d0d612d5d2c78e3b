with panel_d as (select distinct * from monthly_performance)
select d.snapshot_date, p.loan_id, cast(sum(p.principal_writeoff) as decimal(18, 2)) as realized_loss
from (values (date '2022-01-01'), (date '2022-04-01'), (date '2022-07-01'), (date '2022-10-01'), (date '2023-01-01'), (date '2023-04-01'), (date '2023-07-01'), (date '2023-10-01')) d(snapshot_date) join panel_d p
  on p.report_month > d.snapshot_date and p.report_month <= cast(d.snapshot_date + interval 12 month as date)
group by all
