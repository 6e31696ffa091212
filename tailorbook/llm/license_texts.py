"""Sentences that tell license texts apart, for texts that hold a license without naming it."""

# Label, starts of words of which every match holds one, and the sentence in lower-case words. Sentences of one license
# stand before those that several share.
SENTENCES = (
    # MIT and its relatives
    ("mit-0", "furnished", r"and to permit persons to whom the software is furnished to do so the software is provided as is"),
    ("x11", "advertising", r"except as contained in this notice the names? of .{1,80}? shall not be used in advertising or otherwise to promote the sale"),
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "sublicense", r"rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("mit", "furnished", r"to permit persons to whom the software is furnished to do so subject to the following conditions"),
    ("mit", "substantial", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit", "noninfringement", r"warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable"),
    ("mit", "tort", r"whether in an action of contract tort or otherwise arising from out of or in connection with the software"),
    ("ncsa", "disclaimers", r"redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimers"),
    ("ncsa", "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission the software is provided as is without warranty of any kind"),
    ("ncsa", "deal", r"to deal with the software without restriction"),
    ("mit", "deal", r"to deal in the software without restriction"),
    # ISC, HPND and other short permissions
    ("0bsd", "hereby", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("isc", "hereby", r"permission to use copy modify(?: and)?(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "appear", r"provided that the above copyright notice and this permission notice appear in all copies"),
    ("isc", "tortious", r"whether in an action of contract negligence or other tortious action arising out of or in connection with the use or performance of this software"),
    ("isc", "disclaims", r"the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness"),
    ("hpnd", "hereby", r"permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose(?: and without fee)? is hereby granted"),
    ("hpnd", "supporting", r"both that copyright notice and this permission notice appear in supporting documentation"),
    ("hpnd", "publicity", r"not be used in advertising or publicity pertaining to distribution of the software without specific"),
    ("postgresql", "agreement", r"for any purpose without fee and without a written agreement is hereby granted"),
    ("postgresql", "obligations", r"has no obligations to provide maintenance support updates enhancements or modifications"),
    ("ntp", "suitability", r"makes no representations about the suitability of this software for any purpose it is provided as is without express or implied warranty"),
    ("fsfap", "medium", r"copying and distribution of this file with or without modification are permitted in any medium without royalty"),
    ("fsful", "unlimited", r"gives unlimited permission to copy and or distribute it with or without modifications as long as this notice is preserved"),
    ("curl", "holder", r"the name of a copyright holder shall not be used in advertising or otherwise to promote the sale use or other dealings in this software"),
    # BSD
    ("bsd-4-clause", "acknowledg", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsd-4-clause", "includes", r"this product includes software developed by the university of california berkeley and its contributors"),
    ("bsd-3-clause-clear", "patent", r"no express or implied licenses to any party s patent rights are granted by this license"),
    ("bsd-2-clause-patent", "irrevocable", r"each copyright holder and contributor hereby grants to those receiving rights under this license a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("bsd-3-clause", "endorse", r"neither the names? of .{1,120}? may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-3-clause", "endorse", r"the names? of .{1,120}? may not be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-2-clause", "official", r"should not be interpreted as representing official policies either expressed or implied of"),
    ("bsd-1-clause", "redistributions", r"redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer this software is provided"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions", r"redistributions of source code must retain the(?: above)? copyright notice"),
    ("bsd", "redistributions", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd", "holders", r"this software is provided by the copyright holders and contributors as is and any express or implied warranties"),
    ("bsd", "regents", r"this software is provided by the regents and contributors as is and any express or implied warranties"),
    ("bsd", "procurement", r"procurement of substitute goods or services loss of use data or profits or business interruption"),
    # Apache
    ("apache-1.1", "acknowledg", r"the end user documentation included with the redistribution if any must include the following acknowledge?ment"),
    ("apache-1.1", "appear", r"products derived from this software may not be called apache nor may apache appear in their name"),
    ("ecl-2.0", "educational", r"licensed under the educational community licen[sc]e version 2 0"),
    ("apache-2.0", "compliance", r"you may not use this file except in compliance with the licen[sc]e"),
    ("apache-2.0", "agreed", r"unless required by applicable law or agreed to in writing software distributed under the licen[sc]e is distributed on an as is basis"),
    ("apache-2.0", "governing", r"see the licen[sc]e for the specific language governing permissions and limitations under the licen[sc]e"),
    ("apache-2.0", "irrevocable", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright licen[sc]e"),
    ("apache-2.0", "irrevocable", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable except as stated in this section patent licen[sc]e"),
    ("apache-2.0", "prominent", r"you must cause any modified files to carry prominent notices stating that you changed the files"),
    ("apache-2.0", "attribution", r"a readable copy of the attribution notices contained within such notice file"),
    ("apache-2.0", "intentionally", r"any contribution intentionally submitted for inclusion in the work by you to the licensor"),
    # GNU
    ("agpl-3.0", "remotely", r"your modified version must prominently offer all users interacting with it remotely through a computer network"),
    ("agpl-3.0", "server", r"ensure cooperation with the community in the case of network server software"),
    ("lgpl-2.1", "library", r"this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public licen[sc]e as published by the free software foundation either version 2 1"),
    ("lgpl-3.0", "library", r"this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public licen[sc]e as published by the free software foundation either version 3"),
    ("lgpl-2.0", "library", r"this library is free software you can redistribute it and or modify it under the terms of the gnu library general public licen[sc]e"),
    ("lgpl", "library", r"this library is free software you can redistribute it and or modify it"),
    ("lgpl-2.1", "library", r"a program that contains no derivative of any portion of the library but is designed to work with the library"),
    ("lgpl-3.0", "combined", r"a combined work is a work produced by combining or linking an application with the library"),
    ("lgpl", "library", r"this library is distributed in the hope that it will be useful but without any warranty"),
    ("gpl-2.0", "redistribute", r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e as published by the free software foundation either version 2"),
    ("gpl-3.0", "redistribute", r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e as published by the free software foundation either version 3"),
    ("gpl-2.0", "verbatim", r"you may copy and distribute verbatim copies of the program s source code as you receive it"),
    ("gpl-2.0", "whole", r"you must cause any work that you distribute or publish that in whole or in part contains or is derived from the program"),
    ("gpl-2.0", "signed", r"you are not required to accept this licen[sc]e since you have not signed it"),
    ("gpl-2.0", "freedom", r"the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3.0", "convey", r"you may convey verbatim copies of the program s source code as you receive it"),
    ("gpl-3.0", "propagate", r"to propagate a work means to do anything with it that without permission would make you directly or secondarily liable"),
    ("gpl-3.0", "technological", r"no covered work shall be deemed part of an effective technological measure"),
    ("gpl-3.0", "practical", r"the licenses for most software and other practical works are designed to take away your freedom"),
    ("gpl", "redistribute", r"this (?:program|file|software) is free software you can redistribute it and or modify it"),
    ("gpl", "hope", r"this (?:program|file|software) is distributed in the hope that it will be useful but without any warranty"),
    ("gpl", "redistribute", r"this is free software and you are welcome to redistribute it under certain conditions"),
    ("gfdl", "invariant", r"with no invariant sections(?: with)? no front cover texts and(?: with)? no back cover texts"),
    ("gfdl", "document", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[sc]e"),
    ("classpath-exception", "independent", r"permission to link this library with independent modules to produce an executable"),
    ("gcc-exception", "runtime", r"you have permission to propagate a work of target code formed by combining the runtime library with independent modules"),
    ("autoconf-exception", "configuration", r"if you distribute this file as part of a program that contains a configuration script generated by autoconf"),
    ("bison-exception", "skeleton", r"you may create a larger work that contains part or all of the bison parser skeleton"),
    # Mozilla, Eclipse, Sun and other file-based licenses
    ("mpl-2.0", "source", r"this source code form is subject to the terms of the mozilla public licen[sc]e v 2 0"),
    ("mpl-2.0", "incompatible", r"this source code form is incompatible with secondary licenses"),
    ("mpl-2.0", "obtain", r"if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("mpl-1.1", "contents", r"the contents of this file are subject to the mozilla public licen[sc]e version 1 1"),
    ("mpl-1.1", "initial", r"the initial developer of the original code is"),
    ("mpl-1.1", "basis", r"software distributed under the licen[sc]e is distributed on an as is basis without warranty of any kind either express or implied see the licen[sc]e for the specific language governing rights"),
    ("cddl-1.0", "contents", r"the contents of this file are subject to the terms of the common development and distribution licen[sc]e"),
    ("cddl-1.0", "header", r"when distributing covered (?:code|software) include this cddl header notice in each file"),
    ("cpal-1.0", "executable", r"each time an executable(?: and source code)? or a larger work is launched or initially run"),
    ("epl-2.0", "accompanying", r"this program and the accompanying materials are made available under the terms of the eclipse public licen[sc]e(?: v| version)? ?2 0"),
    ("epl-1.0", "accompanying", r"this program and the accompanying materials are made available under the terms of the eclipse public licen[sc]e(?: v| version)? ?1 0"),
    ("epl", "accompanying", r"the accompanying program is provided under the terms of this eclipse public licen[sc]e"),
    ("cpl-1.0", "accompanying", r"the accompanying program is provided under the terms of this common public licen[sc]e"),
    ("ipl-1.0", "accompanying", r"the accompanying program is provided under the terms of this ibm public licen[sc]e"),
    ("apsl-2.0", "modifications", r"this file contains original code and or modifications of original code as defined in and that are subject to the apple public source licen[sc]e"),
    ("osl-3.0", "licensed", r"licensed under the open software licen[sc]e version 3 0"),
    ("afl-3.0", "academic", r"licensed under the academic free licen[sc]e version 3 0"),
    ("eupl-1.2", "european licensor", r"the work is provided under the terms of this licence when the licensor has placed the following notice|licensed under the european union public licence"),
    ("eupl-1.2", "progress", r"the work is a work in progress which is continuously improved by numerous contributors"),
    ("cecill-2.1", "cecill", r"this software is governed by the cecill(?: [bc])? licen[sc]e under french law"),
    ("ms-pl", "accompanying", r"this licen[sc]e governs use of the accompanying software if you use the software you accept this licen[sc]e"),
    ("ms-rl", "reciprocal", r"reciprocal grants for any file you distribute that contains code from the software"),
    # Zlib, Boost, fonts, languages and tools
    ("libpng", "supplied", r"the png reference library is supplied as is"),
    ("bzip2-1.0.6", "redistribution", r"redistribution and use in source and binary forms .{1,400}? the origin of this software must not be misrepresented"),
    ("zlib", "held", r"in no event will the authors? be held liable for any damages arising from the use of this software"),
    ("zlib", "commercial", r"permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("boost-1.0", "accompanying", r"obtaining a copy of the software and accompanying documentation covered by this licen[sc]e"),
    ("boost-1.0", "executable", r"solely in the form of machine executable object code generated by a source language processor"),
    ("python-2.0", "python", r"this licen[sc]e agreement is between the python software foundation psf and the individual or organization"),
    ("python-2.0", "python", r"psf is making python available to licensee on an as is basis"),
    ("php-3.01", "php", r"products derived from this software may not be called php nor may php appear in their name"),
    ("ruby", "verbatim", r"you may make and give away verbatim copies of the source form of the software without restriction"),
    ("artistic-1.0", "artistic", r"the copyright holder maintains some semblance of artistic control over the development of the package"),
    ("artistic-2.0", "permitted", r"you are permitted to use the standard version and create and use modified versions for any purpose without restriction"),
    ("artistic-1.0", "package", r"you may distribute the programs of this package in object code or executable form"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("ssleay", "cryptographic", r"this product includes cryptographic software written by eric young"),
    ("unicode", "unicode", r"permission is hereby granted free of charge to any person obtaining a copy of the unicode data files"),
    ("w3c", "obtaining", r"by obtaining using and or copying this work you the licensee agree that you have read understood and will comply"),
    ("icu", "furnished", r"to permit persons to whom the software is furnished to do so provided that the above copyright notice"),
    ("tcl", "authors", r"the authors hereby grant permission to use copy modify distribute and licen[sc]e this software and its documentation for any purpose"),
    ("vim", "vim", r"there are no restrictions on distributing unmodified copies of vim except that they must include this licen[sc]e text"),
    ("freetype", "freetype", r"portions of this software are copyright .{1,60}? the freetype project"),
    ("ijg", "jpeg", r"this software is based in part on the work of the independent jpeg group"),
    ("lppl-1.3c", "latex", r"this work may be distributed and or modified under the conditions of the latex project public licen[sc]e"),
    ("lppl-1.3c", "maintained", r"this work has the lppl maintenance status maintained"),
    ("ofl-1.1", "font", r"this font software is licensed under the sil open font licen[sc]e"),
    ("ofl-1.1", "font", r"neither the font software nor any of its individual components in original or modified versions may be sold by itself"),
    ("ofl-1.1", "reserved", r"no modified version of the font software may use the reserved font name"),
    ("bitstream-vera", "font", r"permission is hereby granted free of charge to any person obtaining a copy of the fonts accompanying this licen[sc]e"),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("beerware", "beer", r"if we meet some day and you think this stuff is worth it you can buy me a beer in return"),
    ("wtfpl", "fuck", r"you just do what the fuck you want to"),
    ("blessing", "forgiveness", r"may you do good and not evil may you find forgiveness for yourself and forgive others"),
    ("upl-1.0", "larger lrgrwrks", r"any piece of software and or hardware listed in the lrgrwrks txt file|to any person obtaining a copy of this software associated documentation and or data collectively the software .{1,200}? larger works"),
    ("mulan-2.0", "mulan", r"you can use this software according to the terms and conditions of the mulan psl v2"),
    # Source available
    ("busl-1.1", "production", r"the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("sspl-1.0", "service", r"if you make the functionality of the program or a modified version available to third parties as a service"),
    ("elastic-2.0", "hosted", r"you may not provide the software to third parties as a hosted or managed service"),
    ("commons-clause", "sell", r"the grant of rights under the licen[sc]e will not include and the licen[sc]e does not grant to you the right to sell the software"),
    ("polyform-noncommercial-1.0", "noncommercial", r"any noncommercial purpose is a permitted purpose"),
    ("openrail", "derivatives", r"you agree not to use the model or derivatives of the model"),
    ("llama", "monthly", r"greater than 700 million monthly active users in the preceding calendar month"),
    # Public domain
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("unlicense", "relinquishment detriment", r"we intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights|to the detriment of our heirs and successors"),
    ("unlicense", "compile", r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("cc0-1.0", "dedicated", r"dedicated all copyright and related and neighboring rights to this (?:software|work) to the public domain"),
    ("cc0-1.0", "affirmer", r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("cc0-1.0", "waiv", r"has waived all copyright and related or neighboring rights to"),
    ("cc0-1.0", "asking", r"you can copy modify distribute and perform the work even for commercial purposes all without asking permission"),
    ("pddl-1.0", "rightsholder dedication", r"the rightsholder dedicates the work to the public domain for the benefit of the public|open data commons public domain dedication"),
    ("public-domain", "placed", r"(?:has been|is|was) (?:hereby )?placed in the public domain"),
    ("public-domain", "disclaim", r"the authors? (?:hereby )?disclaims? copyright to this source code"),
    ("us-government", "government", r"this (?:is a|work is a|software is a) work of the (?:u s|united states) government and is not subject to copyright"),
    # Creative Commons and data
    ("cc-by-nc-nd", "noncommercial", r"reproduce and share the licensed material in whole or in part for noncommercial purposes only and produce and reproduce but not share adapted material for noncommercial purposes only"),
    ("cc-by-nc", "noncommercial", r"produce reproduce and share adapted material for noncommercial purposes only"),
    ("cc-by-nd", "adapted", r"produce and reproduce but not share adapted material"),
    ("cc-by-sa", "adapter", r"the adapter s licen[sc]e you apply must be a creative commons licen[sc]e with the same licen[sc]e elements"),
    ("cc-by-sa", "remix", r"if you remix transform or build upon the material you must distribute your contributions under the same licen[sc]e"),
    ("cc-by-nd", "remix", r"if you remix transform or build upon the material you may not distribute the modified material"),
    ("cc-by-nc", "commercial", r"you may not use the material for commercial purposes"),
    ("cc-by", "credit", r"you must give appropriate credit provide a link to the licen[sc]e and indicate if changes were made"),
    ("cc-by", "reproduce", r"produce reproduce and share adapted material"),
    ("cc-by", "irrevocable", r"the licensor hereby grants you a worldwide royalty free non sublicensable non exclusive irrevocable licen[sc]e to exercise the licensed rights"),
    ("odbl-1.0", "database", r"you may publicly use any adapted version of this database|any rights in individual contents of the database are licensed under the database contents licen[sc]e"),
    ("odc-by-1.0", "open", r"made available under the open data commons attribution licen[sc]e"),
    ("cdla-permissive-2.0", "data", r"a data recipient may use modify and share the data made available by data provider"),
    ("ogl-uk-3.0", "contains", r"contains public sector information licensed under the open government licen[sc]e"),
    ("etalab-2.0", "licence", r"licence ouverte(?: open licence)?(?: version)? 2 0"),
    # All rights kept
    ("proprietary", "confidential", r"this (?:software|document|file) (?:is|contains) (?:the )?(?:confidential and proprietary|proprietary and confidential) information"),
    ("proprietary", "unauthori", r"unauthori[sz]ed copying of this (?:file|software|document) via any medium is strictly prohibited"),
    ("proprietary", "reproduced", r"no part of this (?:publication|book|document|work) may be reproduced(?: distributed)?(?: stored in a retrieval system)? or transmitted in any form or by any means"),
    ("proprietary", "reproduced copied republished redistributed", r"may not be (?:reproduced|copied|republished|redistributed) without (?:the )?(?:express|prior) (?:written )?(?:consent|permission)"),
)
