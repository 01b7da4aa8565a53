{{overcounts}}
