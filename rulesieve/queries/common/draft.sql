draft_cells AS (
  SELECT line_no,
    list_transform(string_split(regexp_replace(raw_line, '\r$', ''), chr(9)), lambda cell: nullif(cell, '')) AS cells,
    list_transform(cells, lambda cell: CASE WHEN regexp_full_match(cell, '-?[0-9]+') THEN cell END) AS numbers
  FROM (SELECT row_number() OVER (ORDER BY line_no) AS line_no, raw_line FROM draft_rule_lines)
),
draft AS (
  SELECT line_no, try_cast(numbers[1] AS BIGINT) AS id, cells[2] AS rule_id,
    cells[3] AS level_1_forward_rule_content, cells[4] AS level_2_forward_rule_content,
    cells[5] AS level_3_forward_rule_content, cells[6] AS level_1_backward_rule_content,
    cells[7] AS class_label_ch, cells[8] AS class_label_en, cells[9] AS domain_label_ch, cells[10] AS domain_label_en,
    try_cast(numbers[11] AS INT) AS rule_level, cells[12] AS upper_id, try_cast(numbers[13] AS INT) AS is_active,
    cells[14] AS ext_info, cells[15] AS create_time, cells[16] AS update_time
  FROM draft_cells WHERE line_no > 1 AND len(cells) = 16
),
