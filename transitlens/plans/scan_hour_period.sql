SELECT period_hour, period_desc AS period FROM hour_period
