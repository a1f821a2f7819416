-- uses: preprocess_subjects
SELECT usubjid, age, vs_bmi_calc, bmi_comb, und_nutr FROM preprocess_subjects
