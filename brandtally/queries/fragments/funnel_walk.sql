(-- Needs `hits`: the events that match each step. Must be the recursive table `reached`.
 SELECT *, ts AS entered_at, channel AS entry_channel
 FROM hits WHERE step_no = 1
 QUALIFY row_number() OVER (PARTITION BY funnel, user_id ORDER BY place) = 1
 UNION ALL
 SELECT h.*, entered_at, entry_channel
 FROM reached r JOIN hits h
   ON h.funnel = r.funnel AND h.user_id = r.user_id AND h.step_no = r.step_no + 1
  AND h.place > r.place
 QUALIFY row_number() OVER (PARTITION BY h.funnel, h.user_id ORDER BY h.place) = 1)
