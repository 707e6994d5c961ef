SELECT * FROM revised_rates
