-- uses: paired_adjustments
SELECT * FROM paired_adjustments
