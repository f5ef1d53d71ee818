SELECT state, geometry, seller_count FROM {read_boundaries} LEFT JOIN {sellers_per_state} USING (state)
