"""A loan book read from one landing folder, with its derived tables.

``LoanBook`` reads the seven input tables with fixed schemas and exposes the
warehouse tables and marts as lazily built DataFrames.  Each table (and each
parameterised mart, per set of arguments) is built once per book, so a job
that needs the payment fact in several places shares one plan; nothing is
computed until an action runs.

Tables that many marts share can be materialised with :meth:`LoanBook.share`
(written to the session's checkpoint folder) or replaced by an already
published copy with :meth:`LoanBook.adopt`; everything built afterwards
reads that copy instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions import vocab
from loanlens.operators import backtest, ecl, risk, staging, warehouse
from loanlens.session import checkpoint_dir, stored
from loanlens.sources import landing


class LoanBook:
    """Tables of one landing folder.

    With ``materialize=True`` (the default) the loans and the payment fact, which
    many marts share, are written once to the session's checkpoint folder.  That cuts
    their lineage, keeps their partitioning by ``loan_id`` for the joins and windows
    that follow, and survives lost executors.  The PD term structure (one row per
    segment and bucket) is always stored as Parquet: then Spark knows how small it
    is and broadcasts it to the accounts.

    ``payment_columns`` limits the payment rows to what the book's user needs;
    other columns are then neither read nor written.
    """

    def __init__(
        self, spark: SparkSession, root: str, materialize: bool = True, payment_columns: Sequence[str] = ("*",)
    ):
        self.spark = spark
        self.root = root
        self.materialize = materialize
        self.payment_columns = payment_columns
        self._tables: dict[tuple, DataFrame] = {}

    def _shared(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    def _get(self, key: tuple, build: Callable[[], DataFrame]) -> DataFrame:
        if key not in self._tables:
            self._tables[key] = build()
        return self._tables[key]

    def adopt(self, key: str | tuple, df: DataFrame) -> DataFrame:
        """Use ``df`` (for example a published copy) as the table ``key`` from now on."""
        self._tables[key if isinstance(key, tuple) else (key,)] = df
        return df

    def share(self, *keys: str | tuple) -> None:
        """Materialise tables that several later plans read, once, in the checkpoint folder."""
        for key in keys:
            k = key if isinstance(key, tuple) else (key,)
            self._tables[k] = self._shared(self.table(*k))

    def table(self, name: str, *args) -> DataFrame:
        """A table by name, with the arguments of the method of the same name."""
        attr = getattr(self, name)
        return attr(*args) if callable(attr) else attr

    # ------------------------------------------------------------ raw inputs
    @property
    def raw_borrowers(self) -> DataFrame:
        return self._get(("raw_borrowers",), lambda: landing.read_landing(self.spark, self.root, "borrowers"))

    @property
    def raw_loans(self) -> DataFrame:
        return self._get(("raw_loans",), lambda: landing.read_landing(self.spark, self.root, "loans"))

    @property
    def raw_panel(self) -> DataFrame:
        return self._get(("raw_panel",), lambda: landing.read_landing(self.spark, self.root, "monthly_performance"))

    @property
    def lgd_parameters(self) -> DataFrame:
        return self._get(("lgd",), lambda: landing.read_table(self.spark, self.root, "ecl_lgd_parameters"))

    @property
    def ead_parameters(self) -> DataFrame:
        return self._get(("ead",), lambda: landing.read_table(self.spark, self.root, "ecl_ead_parameters"))

    @property
    def scenarios(self) -> DataFrame:
        return self._get(("scenarios",), lambda: landing.read_table(self.spark, self.root, "ecl_scenario_weights"))

    @property
    def watchlist(self) -> DataFrame:
        return self._get(("watchlist",), lambda: landing.read_table(self.spark, self.root, "ecl_watchlist"))

    # --------------------------------------------------------------- staging
    @property
    def staged_borrowers(self) -> DataFrame:
        return self._get(("staged_borrowers",), lambda: staging.stage_borrowers(self.raw_borrowers))

    @property
    def staged_loans(self) -> DataFrame:
        return self._get(("staged_loans",), lambda: staging.stage_loans(self.raw_loans))

    @property
    def staged_panel(self) -> DataFrame:
        return self._get(("staged_panel",), lambda: staging.stage_performance(self.raw_panel))

    @property
    def borrowers(self) -> DataFrame:
        return self._get(("borrowers",), lambda: staging.distinct_borrowers(self.staged_borrowers))

    @property
    def loans(self) -> DataFrame:
        return self._get(("loans",), lambda: self._shared(staging.distinct_loans(self.staged_loans)))

    @property
    def panel(self) -> DataFrame:
        return self._get(("panel",), lambda: staging.distinct_performance(self.staged_panel))

    # ------------------------------------------------------------- warehouse
    @property
    def dim_loan(self) -> DataFrame:
        return self._get(("dim_loan",), lambda: warehouse.dim_loan(self.loans))

    @property
    def fct_loan_origination(self) -> DataFrame:
        return self._get(("fct_loan_origination",), lambda: warehouse.fct_loan_origination(self.loans))

    @property
    def payments(self) -> DataFrame:
        return self._get(
            ("payments",),
            lambda: self._shared(warehouse.payment_rows(self.panel, self.loans).select(*self.payment_columns)),
        )

    @property
    def fct_payment(self) -> DataFrame:
        return self._get(("fct_payment",), lambda: warehouse.fct_payment(self.payments))

    @property
    def borrower_monthly_delinquency(self) -> DataFrame:
        return self._get(
            ("borrower_monthly_delinquency",), lambda: warehouse.borrower_monthly_delinquency(self.payments)
        )

    @property
    def dim_borrower_scd2(self) -> DataFrame:
        return self._get(
            ("dim_borrower_scd2",),
            lambda: warehouse.dim_borrower_scd2(self.borrowers, self.borrower_monthly_delinquency),
        )

    @property
    def fct_loan_state_event(self) -> DataFrame:
        return self._get(("fct_loan_state_event",), lambda: warehouse.fct_loan_state_event(self.payments))

    @property
    def dim_loan_current_state(self) -> DataFrame:
        return self._get(
            ("dim_loan_current_state",), lambda: warehouse.dim_loan_current_state(self.fct_loan_state_event)
        )

    @property
    def fct_loan_lifecycle(self) -> DataFrame:
        return self._get(("fct_loan_lifecycle",), lambda: warehouse.fct_loan_lifecycle(self.loans, self.payments))

    # ------------------------------------------------------------------ risk
    def roll_rate_observations(self, period_months: int = 1) -> DataFrame:
        return self._get(
            ("roll_rate_observations", period_months),
            lambda: risk.roll_rate_observations(self.payments, period_months),
        )

    def roll_rate_matrix(self, period_months: int = 1) -> DataFrame:
        return self._get(
            ("roll_rate_matrix", period_months),
            lambda: risk.roll_rate_matrix(self.roll_rate_observations(period_months)),
        )

    def vintage_cohorts(self, granularity: str = "quarter") -> DataFrame:
        return self._get(
            ("vintage_cohorts", granularity),
            lambda: risk.vintage_cohorts(self.loans, self.fct_loan_lifecycle, granularity),
        )

    def vintage_curve(self, granularity: str = "quarter", max_mob: int = vocab.VINTAGE_MAX_MOB) -> DataFrame:
        return self._get(
            ("vintage_curve", granularity, max_mob),
            lambda: risk.vintage_curve(self.loans, self.fct_loan_lifecycle, granularity, max_mob),
        )

    def cohort_payment_spine(self, granularity: str = "quarter") -> DataFrame:
        return self._get(
            ("cohort_payment_spine", granularity), lambda: risk.cohort_payment_spine(self.payments, granularity)
        )

    def prepayment_speed(self, granularity: str = "quarter") -> DataFrame:
        return self._get(
            ("prepayment_speed", granularity),
            lambda: risk.prepayment_speed(self.cohort_payment_spine(granularity)),
        )

    # ------------------------------------------------------------------- ECL
    @property
    def transition_matrix(self) -> DataFrame:
        return self._get(("transition_matrix",), lambda: ecl.transition_matrix(self.roll_rate_observations(1)))

    @property
    def markov_pd(self) -> DataFrame:
        return self._get(("markov_pd",), lambda: ecl.markov_pd(self.transition_matrix))

    @property
    def vintage_lifetime_pd(self) -> DataFrame:
        return self._get(("vintage_lifetime_pd",), lambda: ecl.vintage_lifetime_pd(self.vintage_curve("quarter")))

    @property
    def pd_term_structure(self) -> DataFrame:
        return self._get(
            ("pd_term_structure",),
            lambda: stored(ecl.pd_term_structure(self.markov_pd, self.vintage_lifetime_pd), "pd"),
        )

    def ifrs9_staging(
        self, multiple: float = vocab.SICR_PD_MULTIPLE, delta: float = vocab.SICR_PD_DELTA
    ) -> DataFrame:
        return self._get(
            ("ifrs9_staging", multiple, delta),
            lambda: ecl.ifrs9_staging(
                self.dim_loan_current_state, self.loans, self.pd_term_structure, self.watchlist, multiple, delta
            ),
        )

    @property
    def ead_by_loan(self) -> DataFrame:
        return self._get(("ead_by_loan",), lambda: ecl.ead_by_loan(self.payments, self.ead_parameters))

    @property
    def lgd_by_loan(self) -> DataFrame:
        return self._get(("lgd_by_loan",), lambda: ecl.lgd_by_loan(self.loans, self.lgd_parameters))

    def ecl_component_rows(self, discounting: bool = False) -> DataFrame:
        return self._get(
            ("ecl_component_rows", discounting),
            lambda: ecl.ecl_component_rows(
                self.ifrs9_staging(),
                self.lgd_by_loan,
                self.ead_by_loan,
                self.fct_loan_lifecycle,
                self.loans,
                self.scenarios,
                discounting,
            ),
        )

    def ecl_components(self, discounting: bool = False) -> DataFrame:
        return self.ecl_component_rows(discounting).select(*ecl.COMPONENT_COLUMNS)

    def allowance_rows(self, discounting: bool = False) -> DataFrame:
        return self._get(
            ("allowance_rows", discounting), lambda: ecl.allowance_rows(self.ecl_component_rows(discounting))
        )

    def ecl_allowance(self, discounting: bool = False) -> DataFrame:
        return self.allowance_rows(discounting).select(*ecl.COMPONENT_COLUMNS)

    def ecl_summary(self, discounting: bool = False) -> DataFrame:
        return self._get(("ecl_summary", discounting), lambda: ecl.ecl_summary(self.allowance_rows(discounting)))

    # -------------------------------------------------------------- backtest
    def portfolio_snapshots(self, dates=vocab.BACKTEST_DATES) -> DataFrame:
        return self._get(
            ("portfolio_snapshots", tuple(dates)), lambda: backtest.portfolio_snapshots(self.payments, dates)
        )

    def modeled_ecl_backtest(self, dates=vocab.BACKTEST_DATES) -> DataFrame:
        return self._get(
            ("modeled_ecl_backtest", tuple(dates)),
            lambda: backtest.modeled_ecl(
                self.portfolio_snapshots(dates), self.pd_term_structure, self.lgd_parameters, self.ead_parameters
            ),
        )

    def realized_loss(self, dates=vocab.BACKTEST_DATES, horizon_months: int = vocab.BACKTEST_HORIZON_MONTHS) -> DataFrame:
        return self._get(
            ("realized_loss", tuple(dates), horizon_months),
            lambda: backtest.realized_loss(self.panel, dates, horizon_months),
        )

    def ecl_backtest_results(self, dates=vocab.BACKTEST_DATES) -> DataFrame:
        return self._get(
            ("ecl_backtest_results", tuple(dates)),
            lambda: backtest.ecl_backtest(
                self.modeled_ecl_backtest(dates),
                backtest.realized_loss(self.payments.where("principal_writeoff_amount != 0"), dates),
            ),
        )

    def backtest_summary(self, dates=vocab.BACKTEST_DATES) -> DataFrame:
        return self._get(
            ("backtest_summary", tuple(dates)), lambda: backtest.backtest_summary(self.ecl_backtest_results(dates))
        )

    def backtest_acceptance(self, dates=vocab.BACKTEST_DATES) -> DataFrame:
        return backtest.backtest_acceptance(self.backtest_summary(dates))


def risk_book(spark: SparkSession, root: str) -> LoanBook:
    """A book for loss models and backtests, whose shared payment rows hold only the columns these read."""
    return LoanBook(spark, root, payment_columns=warehouse.RISK_COLUMNS)
