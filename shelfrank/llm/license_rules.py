"""Licence names by label: label | keyword | regular expression over lower-case words."""

RULES = r"""
0bsd | bsd | (?:0 bsd|zero clause bsd) licen[sc]e
0bsd | 0bsd | 0bsd licen[sc]e
afl-3.0 | academic | academic free licen[sc]e(?: (?:version|v) ?3(?: 0)?)?
agpl-3.0 | affero | (?:gnu )?affero general public licen[sc]e(?: (?:version|v)? ?3(?: 0)?)?
agpl-3.0 | agpl | (?:gnu )?agpl(?: v?3(?: 0)?)?(?: licen[sc]e)?
agpl-3.0 | agpl3 | (?:gnu )?agpl3(?: 0)?(?: licen[sc]e)?
agpl-3.0 | agplv3 | (?:gnu )?agplv3(?: 0)?(?: licen[sc]e)?
apache-1.1 | apache | apache (?:software )?licen[sc]e (?:version |v)?1 1
apache-2.0 | apache | apache (?:software )?licen[sc]e (?:version |v)?2(?: 0)?
apache-2.0 | apache | apache 2(?: 0)? licen[sc]e
apsl-2.0 | apple | apple public source licen[sc]e(?: (?:version )?2(?: 0)?)?
artistic-1.0 | artistic | artistic licen[sc]e (?:version )?1(?: 0)?
artistic-2.0 | artistic | artistic licen[sc]e (?:version )?2(?: 0)?
beerware | beer | beer ?ware licen[sc]e
beerware | beerware | beerware licen[sc]e
blueoak-1.0.0 | oak | blue oak model licen[sc]e(?: 1 0 0)?
bsd-2-clause | bsd | (?:simplified bsd|(?:2|two) clause bsd|bsd (?:2|two) clause) licen[sc]e
bsd-2-clause | freebsd | freebsd licen[sc]e
bsd-3-clause | bsd | (?:new bsd|modified bsd|revised bsd|(?:3|three) clause bsd|bsd (?:3|three) clause) licen[sc]e
bsd-4-clause | bsd | (?:original bsd|(?:4|four) clause bsd|bsd (?:4|four) clause) licen[sc]e
bsd | bsd | bsd(?: style)? licen[sc]e
bsl-1.0 | boost | boost software licen[sc]e(?: (?:version )?1(?: 0)?)?
busl-1.1 | business | business source licen[sc]e(?: (?:version )?1 1)?
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc-by-4.0 | cc | cc by 4 0
cc-by-4.0 | attribution | creative commons attribution 4 0(?: international)?(?: licen[sc]e)?
cc-by-3.0 | cc | cc by 3 0
cc-by-3.0 | attribution | creative commons attribution 3 0(?: unported)?(?: licen[sc]e)?
cc-by-sa-4.0 | cc | cc by sa 4 0
cc-by-sa-4.0 | sharealike | creative commons attribution sharealike 4 0(?: international)?(?: licen[sc]e)?
cc-by-sa-3.0 | cc | cc by sa 3 0
cc-by-sa-3.0 | sharealike | creative commons attribution sharealike 3 0(?: unported)?(?: licen[sc]e)?
cc-by-nc-4.0 | cc | cc by nc 4 0
cc-by-nc-4.0 | noncommercial | creative commons attribution noncommercial 4 0(?: international)?(?: licen[sc]e)?
cc-by-nd-4.0 | cc | cc by nd 4 0
cc-by-nd-4.0 | noderivatives | creative commons attribution noderivatives 4 0(?: international)?(?: licen[sc]e)?
cc-by-nc-sa-4.0 | cc | cc by nc sa 4 0
cc-by-nc-sa-4.0 | noncommercial | creative commons attribution noncommercial sharealike 4 0(?: international)?(?: licen[sc]e)?
cc-by-nc-nd-4.0 | cc | cc by nc nd 4 0
cc-by-nc-nd-4.0 | noncommercial | creative commons attribution noncommercial noderivatives 4 0(?: international)?(?: licen[sc]e)?
cc-by | cc | cc by(?: licen[sc]e)?
creative-commons | commons | creative commons licen[sc]e
cddl-1.0 | cddl | cddl(?: 1 0)?(?: licen[sc]e)?
cddl-1.0 | distribution | common development and distribution licen[sc]e(?: 1 0)?
cecill-2.1 | cecill | cecill(?: v?2 1)?(?: free software)? licen[sc]e
cpl-1.0 | common | common public licen[sc]e(?: (?:version )?1 0)?
ecl-2.0 | educational | educational community licen[sc]e(?: (?:version )?2 0)?
epl-1.0 | eclipse | eclipse public licen[sc]e (?:version |v)?1 0
epl-2.0 | eclipse | eclipse public licen[sc]e(?: (?:version |v)?2 0)?
eupl-1.2 | eupl | eupl(?: v?1 2)?(?: licen[sc]e)?
eupl-1.2 | union | european union public licen[sc]e(?: v?1 2)?
gfdl-1.3 | documentation | gnu free documentation licen[sc]e(?: (?:version )?1 3)?
gpl-1.0 | gpl | (?:gnu )?gpl v?1(?: 0)?
gpl-2.0 | gpl | (?:gnu )?gpl(?: version)? v?2(?: 0)?
gpl-2.0 | gplv2 | (?:gnu )?gplv2
gpl-2.0 | public | (?:gnu )?general public licen[sc]e (?:version |v)?2(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl(?: version)? v?3(?: 0)?
gpl-3.0 | gplv3 | (?:gnu )?gplv3
gpl-3.0 | public | (?:gnu )?general public licen[sc]e (?:version |v)?3(?: 0)?
isc | isc | isc licen[sc]e
lgpl-2.1 | lgpl | (?:gnu )?lgpl(?: version)? v?2 1
lgpl-2.1 | lesser | (?:gnu )?lesser general public licen[sc]e (?:version |v)?2 1
lgpl-3.0 | lgpl | (?:gnu )?lgpl(?: version)? v?3(?: 0)?
lgpl-3.0 | lesser | (?:gnu )?lesser general public licen[sc]e (?:version |v)?3(?: 0)?
lgpl | lesser | (?:gnu )?lesser general public licen[sc]e
lgpl-2.0 | library | (?:gnu )?library general public licen[sc]e(?: (?:version )?2(?: 0)?)?
lppl-1.3c | latex | latex project public licen[sc]e(?: 1 3c?)?
mit-0 | mit | mit no attribution licen[sc]e
mit | expat | expat licen[sc]e
mit | x11 | (?:mit )?x11 licen[sc]e
mit | mit | mit style licen[sc]e
mpl-1.1 | mozilla | mozilla public licen[sc]e (?:version |v)?1 1
mpl-2.0 | mozilla | mozilla public licen[sc]e(?: (?:version |v)?2 0)?
ms-pl | microsoft | microsoft public licen[sc]e
ms-rl | microsoft | microsoft reciprocal licen[sc]e
mulanpsl-2.0 | mulan | mulan psl v?2|mulan permissive software licen[sc]e(?: v?2)?
ncsa | ncsa | (?:university of illinois )?ncsa open source licen[sc]e
odbl-1.0 | database | open (?:data commons open )?database licen[sc]e(?: v?1 0)?
odc-by-1.0 | commons | open data commons attribution licen[sc]e(?: v?1 0)?
ofl-1.1 | font | (?:sil )?open font licen[sc]e(?: (?:version )?1 1)?
openrail | openrail | (?:creativeml |bigscience )?openrail(?: m)?(?: licen[sc]e)?
openssl | openssl | openssl licen[sc]e
osl-3.0 | software | open software licen[sc]e (?:version |v)?3 0
php-3.01 | php | php licen[sc]e(?: (?:version )?3 01)?
postgresql | postgresql | postgresql licen[sc]e
psf-2.0 | python | python software foundation licen[sc]e(?: (?:version )?2)?
public-domain | domain | (?:dedicated to|released into|placed in|in) the public domain
qpl-1.0 | public | q public licen[sc]e(?: 1 0)?
ruby | ruby | ruby licen[sc]e
sspl-1.0 | server | server side public licen[sc]e(?: (?:version )?1)?
unicode-3.0 | unicode | unicode licen[sc]e(?: v3)?
unlicense | unlicense | (?:the )?unlicense
upl-1.0 | universal | universal permissive licen[sc]e(?: 1 0)?
vim | vim | vim licen[sc]e
w3c | w3c | w3c software(?: notice and)? licen[sc]e
wtfpl | wtfpl | wtfpl(?: version 2)?
zlib | zlib | zlib(?: libpng)? licen[sc]e
zpl-2.1 | zope | zope public licen[sc]e(?: 2 1)?
aal | assurance | attribution assurance licen[sc]e
adsl | amazon | amazon digital services licen[sc]e
aladdin | aladdin | aladdin free public licen[sc]e
apl-1.0 | adaptive | adaptive public licen[sc]e(?: 1 0)?
bittorrent-1.1 | bittorrent | bittorrent open source licen[sc]e(?: (?:version )?1 1)?
bsd-1-clause | bsd | (?:(?:1|one) clause bsd|bsd (?:1|one) clause) licen[sc]e
bsd-3-clause-clear | bsd | clear bsd licen[sc]e
catosl-1.1 | trusted | computer associates trusted open source licen[sc]e(?: 1 1)?
cc-by-1.0 | cc | cc by 1 0
cc-by-2.0 | cc | cc by 2 0
cc-by-2.5 | cc | cc by 2 5
cc-by-sa-1.0 | cc | cc by sa 1 0
cc-by-sa-2.0 | cc | cc by sa 2 0
cc-by-sa-2.5 | cc | cc by sa 2 5
cc-by-nc-2.0 | cc | cc by nc 2 0
cc-by-nc-2.5 | cc | cc by nc 2 5
cc-by-nc-3.0 | cc | cc by nc 3 0
cc-by-nc-3.0 | noncommercial | creative commons attribution noncommercial 3 0(?: unported)?(?: licen[sc]e)?
cc-by-nd-2.0 | cc | cc by nd 2 0
cc-by-nd-2.5 | cc | cc by nd 2 5
cc-by-nd-3.0 | cc | cc by nd 3 0
cc-by-nd-3.0 | noderivs | creative commons attribution noderivs 3 0(?: unported)?(?: licen[sc]e)?
cc-by-nc-sa-2.0 | cc | cc by nc sa 2 0
cc-by-nc-sa-2.5 | cc | cc by nc sa 2 5
cc-by-nc-sa-3.0 | cc | cc by nc sa 3 0
cc-by-nc-sa-3.0 | noncommercial | creative commons attribution noncommercial sharealike 3 0(?: unported)?(?: licen[sc]e)?
cc-by-nc-nd-2.0 | cc | cc by nc nd 2 0
cc-by-nc-nd-2.5 | cc | cc by nc nd 2 5
cc-by-nc-nd-3.0 | cc | cc by nc nd 3 0
cc-by-nc-nd-3.0 | noncommercial | creative commons attribution noncommercial noderivs 3 0(?: unported)?(?: licen[sc]e)?
cdla-permissive-2.0 | community | community data licen[sc]e agreement permissive(?: version)? 2 0
cdla-sharing-1.0 | community | community data licen[sc]e agreement sharing(?: version)? 1 0
cecill-b | cecill | cecill b(?: free software)? licen[sc]e
cecill-c | cecill | cecill c(?: free software)? licen[sc]e
cern-ohl-p-2.0 | cern | cern open hardware licen[sc]e version 2 permissive
cern-ohl-s-2.0 | cern | cern open hardware licen[sc]e version 2 strongly reciprocal
cern-ohl-w-2.0 | cern | cern open hardware licen[sc]e version 2 weakly reciprocal
clartistic | clarified | clarified artistic licen[sc]e
cnri-python | cnri | cnri python licen[sc]e
condor-1.1 | condor | condor public licen[sc]e(?: (?:version )?1 1)?
cpal-1.0 | attribution | common public attribution licen[sc]e(?: (?:version )?1 0)?
cua-opl-1.0 | cua | cua office public licen[sc]e(?: (?:version )?1 0)?
curl | curl | curl licen[sc]e
efl-2.0 | eiffel | eiffel forum licen[sc]e(?: (?:version )?2)?
elastic-2.0 | elastic | elastic licen[sc]e(?: (?:version )?2(?: 0)?)?
entessa | entessa | entessa public licen[sc]e
erlpl-1.1 | erlang | erlang public licen[sc]e(?: (?:version )?1 1)?
eudatagrid | datagrid | eu datagrid software licen[sc]e
frameworx-1.0 | frameworx | frameworx open licen[sc]e(?: 1 0)?
fsfap | permissive | fsf all permissive licen[sc]e
ftl | freetype | freetype(?: project)? licen[sc]e
glide | glide | 3dfx glide(?: source code general public)? licen[sc]e
hippocratic-2.1 | hippocratic | hippocratic licen[sc]e(?: (?:version )?2 1)?
icu | icu | icu licen[sc]e
ijg | jpeg | independent jpeg group licen[sc]e
imagemagick | imagemagick | imagemagick licen[sc]e
info-zip | zip | info zip licen[sc]e
intel | intel | intel open source licen[sc]e
ipa | ipa | ipa font licen[sc]e
ipl-1.0 | ibm | ibm public licen[sc]e(?: (?:version )?1 0)?
jasper-2.0 | jasper | jasper licen[sc]e(?: (?:version )?2 0)?
json | json | json licen[sc]e
lal-1.3 | art | free art licen[sc]e(?: 1 3)?|licence art libre(?: 1 3)?
leptonica | leptonica | leptonica licen[sc]e
libpng | libpng | libpng licen[sc]e
libtiff | libtiff | libtiff licen[sc]e
lpl-1.02 | lucent | lucent public licen[sc]e(?: (?:version )?1 02)?
miros | miros | miros licen[sc]e
motosoto | motosoto | motosoto(?: open source)? licen[sc]e
mpl-1.0 | mozilla | mozilla public licen[sc]e (?:version |v)?1 0
ms-lpl | microsoft | microsoft limited public licen[sc]e
multics | multics | multics licen[sc]e
naumen | naumen | naumen public licen[sc]e
netcdf | netcdf | netcdf licen[sc]e
ngpl | nethack | nethack general public licen[sc]e
nokia | nokia | nokia open source licen[sc]e
npl-1.1 | netscape | netscape public licen[sc]e(?: (?:version )?1 1)?
nposl-3.0 | profit | non profit open software licen[sc]e(?: (?:version )?3 0)?
ntp | ntp | ntp licen[sc]e
oclc-2.0 | oclc | oclc research public licen[sc]e(?: 2 0)?
ogl-uk-3.0 | government | open government licen[sc]e(?: v?3(?: 0)?)?
oldap-2.8 | openldap | openldap public licen[sc]e(?: (?:version )?2 8)?
opubl-1.0 | publication | open publication licen[sc]e(?: v?1 0)?
oset-pl-2.1 | oset | oset public licen[sc]e(?: (?:version )?2 1)?
parity-7.0.0 | parity | parity public licen[sc]e(?: 7 0 0)?
pddl-1.0 | dedication | (?:open data commons )?public domain dedication and licen[sc]e(?: 1 0)?
php-3.0 | php | php licen[sc]e (?:version )?3 0
polyform-noncommercial-1.0.0 | polyform | polyform noncommercial licen[sc]e(?: 1 0 0)?
polyform-small-business-1.0.0 | polyform | polyform small business licen[sc]e(?: 1 0 0)?
qhull | qhull | qhull licen[sc]e
rpl-1.5 | reciprocal | reciprocal public licen[sc]e(?: (?:version )?1 5)?
rpsl-1.0 | realnetworks | realnetworks public source licen[sc]e(?: (?:version )?1 0)?
rscpl | ricoh | ricoh source code public licen[sc]e
sgi-b-2.0 | sgi | sgi free software licen[sc]e b(?: (?:version )?2 0)?
simpl-2.0 | simple | simple public licen[sc]e(?: 2 0)?
sissl | industry | sun industry standards source licen[sc]e
sleepycat | sleepycat | sleepycat licen[sc]e
smlnj | jersey | standard ml of new jersey licen[sc]e
spl-1.0 | sun | sun public licen[sc]e(?: (?:version )?1 0)?
tcl | tcl | tcl(?: tk)? licen[sc]e
vsl-1.0 | vovida | vovida software licen[sc]e(?: (?:version )?1 0)?
watcom-1.0 | watcom | sybase open watcom public licen[sc]e(?: (?:version )?1 0)?
xnet | net | x net licen[sc]e
ypl-1.1 | yahoo | yahoo public licen[sc]e(?: (?:version )?1 1)?
zend-2.0 | zend | zend(?: engine)? licen[sc]e(?: (?:version )?2 0)?
zimbra-1.4 | zimbra | zimbra public licen[sc]e(?: (?:version )?1 4)?
proprietary | reserved | all rights reserved
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy
isc | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
apache-2.0 | apache | you may not use this file except in compliance with the license
gpl | redistribute | you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e
zlib | altered | altered source versions must be plainly marked as such
bsl-1.0 | boost | distributed under the boost software licen[sc]e
unlicense | unencumbered | this is free and unencumbered software released into the public domain
mpl-2.0 | covered | this source code form is subject to the terms of the mozilla public licen[sc]e
"""
