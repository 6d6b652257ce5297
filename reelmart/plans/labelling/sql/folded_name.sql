-- "full_name" with its Latin letters in ASCII. Of the letters that carry no removable accent,
-- this spells out only the common ones.
regexp_extract_all(regexp_replace(full_name, '[\x{0300}-\x{036F}]', '', 'g'), '\p{Latin}+|\P{Latin}+')
    .list_transform(lambda run: if(regexp_matches(run, '\p{Latin}'), strip_accents(run), run))
    .list_reduce(lambda folded, run: folded || run, '')
    .translate('ØøŁłĐđ', 'OoLlDd')
    .replace('ß', 'ss')
    .replace('Æ', 'AE')
    .replace('æ', 'ae')
