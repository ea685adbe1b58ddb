-- uses: yearly_comparison
SELECT * EXCLUDE (acceptance_rate) FROM yearly_comparison
