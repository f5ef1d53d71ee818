SELECT state, geometry, customer_count FROM {read_boundaries} LEFT JOIN {customers_per_state} USING (state)
