event IN ('purchase', 'form_submit', 'call_click')
