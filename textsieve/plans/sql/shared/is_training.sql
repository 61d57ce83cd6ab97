md5('42:' || text) < 'cccccccd'
