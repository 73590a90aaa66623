-- uses: dimension_conflicts
SELECT DISTINCT dimension, key_value, variants AS row_count FROM dimension_conflicts
