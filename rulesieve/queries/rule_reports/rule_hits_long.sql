WITH RECURSIVE
-- with: all_labelled
SELECT row_key, mobile_id, the_date, file_no, rule_id, rules.rule_level, rules.class_label_en, domain_label_en
FROM source JOIN fired USING (msg) JOIN rules USING (rule_id)
